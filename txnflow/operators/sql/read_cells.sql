-- One row per cell of `text_rows`, which has a `row_key` and the business columns as text.
-- A number is worked out digit by digit, in `units` of 1 or of a cent.
WITH cells AS (
    SELECT row_key, unnest(range(11)) AS place, unnest(${business_column_names}) AS column_name,
           unnest([${business_columns}]) AS cell
    FROM text_rows
), forms AS (
    SELECT *,
        CASE column_name WHEN 'type' THEN 32 WHEN 'nameorig' THEN 64 WHEN 'namedest' THEN 64 END
            AS text_limit,
        column_name = 'amount' OR column_name LIKE '%balance%' AS is_money,
        coalesce(cell, '') IN (
            '', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>',
            '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') AS missing,
        regexp_full_match(coalesce(cell, ''), ' *[+-]?(?i:inf|infinity) *') AS infinite,
        regexp_full_match(coalesce(cell, ''), ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') AS finite,
        regexp_extract(cell, '^ *([+-]?)(\d*)\.?(\d*)[eE]?([+-]?\d*)',
                       ['sign', 'whole', 'fraction', 'exponent']) AS parts
    FROM cells
), shifted AS (
    SELECT *, ltrim(parts.whole || parts.fraction, '0') AS digits,
        length(digits) - length(parts.fraction) + coalesce(try_cast(parts.exponent AS DOUBLE), 0)
            + 2 * is_money::INT AS kept_digits
    FROM forms
), valued AS (
    SELECT *, CASE WHEN parts.sign = '-' THEN -1 ELSE 1 END * CASE
        WHEN NOT finite OR digits = '' OR kept_digits < 0 THEN 0
        WHEN kept_digits > 20 THEN 100000000000000000000
        ELSE ('0' || rpad(digits, kept_digits::INT, '0'))::HUGEINT
             + (is_money AND substr(digits, kept_digits::INT + 1, 1) >= '5')::INT
    END AS units
    FROM shifted
)
SELECT row_key, place, column_name, missing,
    text_limit IS NULL AND NOT (missing OR finite OR infinite) AS junk,
    CASE WHEN text_limit IS NOT NULL THEN NOT missing AND length(cell) > text_limit
         WHEN is_money THEN infinite OR abs(units) >= 1000000000000000000
         ELSE infinite OR units NOT BETWEEN -2147483648 AND 2147483647 END AS unfit,
    text_limit IS NULL AND finite AND digits <> '' AND length(rtrim(digits, '0')) > kept_digits
        AS inexact,
    CASE WHEN unfit THEN NULL
         WHEN is_money THEN (units::DECIMAL(30, 0) * 0.01)::VARCHAR
         WHEN text_limit IS NULL THEN units::VARCHAR
         WHEN missing THEN 'nan' ELSE cell END AS value
FROM valued
