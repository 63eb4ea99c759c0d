WITH links AS (SELECT src, dst, sum(amount) AS total FROM (${transfers}) WHERE src <> dst GROUP BY ALL)
SELECT a.src AS account_a, b.src AS account_b, c.src AS account_c,
       least(a.total, b.total, c.total) AS circled_amount
FROM links a JOIN links b ON a.dst = b.src JOIN links c ON b.dst = c.src AND c.dst = a.src
WHERE a.src < b.src AND a.src < c.src
