-- The rows of `text_rows` in the staged types.
SELECT row_key, v[1]::INT AS step, v[2] AS type, v[3]::DECIMAL(18, 2) AS amount, v[4] AS nameorig,
    v[5]::DECIMAL(18, 2) AS oldbalanceorg, v[6]::DECIMAL(18, 2) AS newbalanceorig, v[7] AS namedest,
    v[8]::DECIMAL(18, 2) AS oldbalancedest, v[9]::DECIMAL(18, 2) AS newbalancedest,
    v[10]::INT AS isfraud, v[11]::INT AS isflaggedfraud, unfit_columns
FROM (
    SELECT row_key, list(value ORDER BY place) AS v,
        coalesce(string_agg(column_name, ',' ORDER BY place) FILTER (unfit), '') AS unfit_columns
    FROM (${read_cells})
    GROUP BY row_key
)
