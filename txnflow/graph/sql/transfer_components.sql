WITH RECURSIVE transfers AS (${transfers}),
links AS (SELECT src, dst FROM transfers UNION SELECT dst, src FROM transfers),
-- Names spread outward, but only from accounts that have no smaller neighbour.
reach (account, origin) AS (
    SELECT src, src FROM links GROUP BY src HAVING src <= min(dst)
    UNION
    SELECT dst, origin FROM reach JOIN links ON src = account WHERE dst > origin
),
members AS (SELECT account, min(origin) AS network FROM reach GROUP BY account),
frauds AS (SELECT src AS account, count(*) AS sent FROM transfers WHERE fraud GROUP BY src)
SELECT account, network, count(*) OVER (PARTITION BY network) AS network_size,
       coalesce(sum(sent) OVER (PARTITION BY network), 0)::BIGINT AS fraud_transfers
FROM members LEFT JOIN frauds USING (account)
