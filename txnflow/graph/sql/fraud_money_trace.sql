WITH RECURSIVE transfers AS (${transfers}),
tainted AS (
    SELECT * FROM transfers WHERE fraud
    UNION
    SELECT later.* FROM tainted JOIN transfers later
        ON later.src = tainted.dst AND later.step >= tainted.step
)
SELECT dst AS account, min(step) AS first_step, count(*) AS tainted_transfers,
       bool_or(fraud) AS direct
FROM tainted
GROUP BY dst
