SELECT id, count(*) OVER sent AS orig_rows, coalesce(sum(amount) OVER sent, 0) AS orig_amount,
       count(*) OVER received AS dest_rows, coalesce(sum(amount) OVER received, 0) AS dest_amount
FROM (${valid_transactions})
WINDOW sent AS (PARTITION BY nameorig ORDER BY step RANGE BETWEEN 24 PRECEDING AND 1 PRECEDING),
       received AS (PARTITION BY namedest ORDER BY step RANGE BETWEEN 24 PRECEDING AND 1 PRECEDING)
