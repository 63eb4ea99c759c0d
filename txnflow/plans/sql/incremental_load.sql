SELECT *, ${derived_columns} FROM (${rows_above_step_mark}) WHERE ${is_valid}
