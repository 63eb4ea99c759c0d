SELECT name, expression, mark_value, count(id) AS pending_rows,
       count(id) FILTER (${is_valid}) AS pending_valid_rows
FROM (${integer_marks})
LEFT JOIN staged_transactions ON CASE expression WHEN 'id' THEN id ELSE step END > mark_value
WHERE entity = 'staged_transactions' AND expression IN ('step', 'id')
GROUP BY ALL
