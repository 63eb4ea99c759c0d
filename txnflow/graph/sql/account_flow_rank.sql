WITH RECURSIVE transfers AS (${transfers}),
accounts AS (SELECT src AS account FROM transfers UNION SELECT dst FROM transfers),
-- The links without a share keep every account in every iteration.
links AS (
    SELECT src, dst, sum(amount)::DOUBLE / (sum(sum(amount)) OVER (PARTITION BY src))::DOUBLE AS share
    FROM transfers GROUP BY src, dst
    UNION ALL SELECT account, account, 0 FROM accounts
),
scores (iteration, account, score) AS (
    SELECT 0, account, 1 / count(*) OVER () FROM accounts
    UNION ALL
    SELECT iteration + 1, dst,
        0.15 / count(*) OVER ()
            + 0.85 * (sum(score * share) + (1 - sum(sum(score * share)) OVER ()) / count(*) OVER ())
    FROM scores JOIN links ON src = account
    WHERE iteration < 20
    GROUP BY iteration, dst
)
SELECT account, score FROM scores WHERE iteration = 20
