SELECT row_id, source_id, batch_no, exported_at, received_at,
       regexp_replace(COLUMNS(* EXCLUDE (row_id, source_id, batch_no, exported_at, received_at)),
                      '{padding}', '', 'g')
FROM employee_rows
