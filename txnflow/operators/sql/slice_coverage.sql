WITH covered AS (
    SELECT r.export_id, row_number() OVER (PARTITION BY r.export_id ORDER BY row_id) AS place,
           count(request_id) AS times_requested
    FROM raw_transactions r LEFT JOIN (${requested_rows}) USING (row_id)
    GROUP BY r.export_id, row_id
), stretches AS (
    SELECT *, place - row_number() OVER (PARTITION BY export_id, times_requested ORDER BY place)
        AS stretch
    FROM covered
)
SELECT export_id, min(place) AS first_row, max(place) AS last_row, times_requested
FROM stretches
GROUP BY export_id, times_requested, stretch
