-- uses: clean_staged_batches
SELECT * FROM clean_staged_batches
QUALIFY row_number() OVER (PARTITION BY source_id, employee_id ORDER BY batch_no DESC, row_id DESC) = 1
