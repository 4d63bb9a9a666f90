-- uses: cell_failures
SELECT row_id, message FROM cell_failures WHERE rule = 'email' AND NOT repaired
