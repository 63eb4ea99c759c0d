SELECT row_id, type, nameorig, namedest FROM (${conform_raw_rows})
