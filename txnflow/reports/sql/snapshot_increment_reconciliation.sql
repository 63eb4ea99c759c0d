SELECT (step // 24)::BIGINT AS transaction_day, count(*) AS snapshot_rows,
    count(*) FILTER (was_read) AS incremental_rows,
    count(*) FILTER (NOT was_read) AS missing_rows,
    coalesce(sum(amount) FILTER (NOT was_read), 0) AS missing_amount,
    min(id) FILTER (NOT was_read) AS first_missing_id
FROM (${replayed_step_marks})
WHERE ${is_valid}
GROUP BY ALL
