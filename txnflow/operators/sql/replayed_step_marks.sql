SELECT s.*, run_no, mark_before, mark_after, coalesce(step > mark_before, true) AS was_read
FROM staged_transactions s
JOIN (
    SELECT loaded_at, row_number() OVER in_turn AS run_no,
        max(max(step)) OVER (in_turn ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark_before,
        max(max(step)) OVER in_turn AS mark_after
    FROM staged_transactions
    GROUP BY loaded_at
    WINDOW in_turn AS (ORDER BY loaded_at NULLS FIRST)
) runs ON s.loaded_at IS NOT DISTINCT FROM runs.loaded_at
