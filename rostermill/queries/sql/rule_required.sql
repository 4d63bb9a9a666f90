-- uses: cell_failures
SELECT row_id, column_name AS field_name, message
FROM cell_failures WHERE rule = 'required' AND NOT repaired
