SELECT type, n AS row_count, amounts[(n * 25 + 99) // 100] AS p25,
    amounts[(n * 50 + 99) // 100] AS p50, amounts[(n * 75 + 99) // 100] AS p75,
    amounts[(n * 95 + 99) // 100] AS p95, amounts[(n * 99 + 99) // 100] AS p99
FROM (
    SELECT type, count(*) AS n, list(amount ORDER BY amount) AS amounts
    FROM (${valid_transactions})
    GROUP BY type
)
