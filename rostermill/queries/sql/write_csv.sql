SELECT row_id, nullif(COLUMNS(* EXCLUDE (row_id, source_id, batch_no, exported_at, received_at)), '')
FROM employee_rows
