SELECT name, entity, expression, type, value, description, modified_time,
       count(*) OVER (PARTITION BY name) AS record_count
FROM mark_log
QUALIFY row_number() OVER (PARTITION BY name ORDER BY modified_time DESC, mark_id DESC) = 1
