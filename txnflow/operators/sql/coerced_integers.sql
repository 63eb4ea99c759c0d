SELECT row_id, step, isfraud, isflaggedfraud FROM (${conform_raw_rows})
