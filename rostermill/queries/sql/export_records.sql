SELECT source_id, nullif(COLUMNS(* EXCLUDE (source_id, batch_no))::VARCHAR, '') FROM staff_register
