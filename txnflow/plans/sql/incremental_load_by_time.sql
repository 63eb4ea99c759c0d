WITH mark AS (
    SELECT try_strptime(value, '%Y-%m-%dT%H:%M:%S.%f') AS mark_time
    FROM (${current_marks})
    WHERE name = 'loaded_at_mark' AND strftime(mark_time, '%Y-%m-%dT%H:%M:%S.%f') = value
)
SELECT * FROM (${enriched_transactions})
WHERE loaded_at > (SELECT mark_time FROM mark) OR NOT EXISTS (FROM mark)
