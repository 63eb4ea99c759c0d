SELECT run_no, loaded_at, mark_before, mark_after,
    count(*) FILTER (was_read) AS rows_read,
    count(*) FILTER (was_read AND ${is_valid}) AS rows_written,
    count(*) FILTER (NOT was_read AND ${is_valid}) AS rows_missed
FROM (${replayed_step_marks})
GROUP BY ALL
