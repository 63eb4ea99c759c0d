SELECT row_id, amount, oldbalanceorg, newbalanceorig, oldbalancedest, newbalancedest
FROM (${conform_raw_rows})
