-- uses: cell_failures
SELECT row_id, message FROM cell_failures WHERE rule = 'phone' AND NOT repaired
