SELECT name, entity, expression, try_cast(value AS BIGINT) AS mark_value
FROM (${current_marks})
WHERE regexp_full_match(value, '-?[0-9]{1,18}')
