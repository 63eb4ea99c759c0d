WITH records AS (
    SELECT name, modified_time, mark_id, try_cast(value AS BIGINT) AS number,
           number - lag(number) OVER (PARTITION BY name ORDER BY modified_time, mark_id) AS rise
    FROM mark_log
    WHERE type = 'column_int' AND regexp_full_match(value, '-?[0-9]{1,18}')
)
SELECT name, count(*) AS record_count, count(*) FILTER (rise > 0) AS advances,
    count(*) FILTER (rise = 0) AS stalls, count(*) FILTER (rise < 0) AS rewinds,
    max(rise) FILTER (rise > 0) AS largest_jump,
    last(number ORDER BY modified_time, mark_id) AS current_value, max(number) AS peak_value
FROM records
GROUP BY name
