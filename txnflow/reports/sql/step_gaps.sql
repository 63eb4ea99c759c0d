SELECT step + 1 AS first_step, lead(step) OVER (ORDER BY step) - 1 AS last_step,
       (last_step - step)::BIGINT AS missing_steps
FROM (SELECT DISTINCT step FROM (${valid_transactions}))
QUALIFY missing_steps > 0
