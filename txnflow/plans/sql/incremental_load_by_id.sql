SELECT * FROM (${enriched_transactions})
WHERE (id > (SELECT mark_value FROM (${integer_marks}) WHERE name = 'id_mark')) IS NOT FALSE
