SELECT type,
    count(*) FILTER (isfraud = 1 AND isflaggedfraud = 1) AS caught,
    count(*) FILTER (isfraud = 1 AND isflaggedfraud = 0) AS missed,
    count(*) FILTER (isfraud = 0 AND isflaggedfraud = 1) AS false_alarms,
    count(*) FILTER (isfraud = 0 AND isflaggedfraud = 0) AS clean_rows,
    count(*) - caught - missed - false_alarms - clean_rows AS odd_rows,
    coalesce(sum(amount) FILTER (isfraud = 1 AND isflaggedfraud = 0), 0) AS missed_amount,
    caught / nullif(caught + false_alarms, 0) AS flag_precision,
    caught / nullif(caught + missed, 0) AS flag_recall
FROM (${valid_transactions})
GROUP BY type
