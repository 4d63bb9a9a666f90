-- uses: clean_staged_batches
SELECT *, [first_name, last_name, email, job_title, phone_number, hire_date::VARCHAR] AS details
FROM clean_staged_batches
QUALIFY row_number() OVER (PARTITION BY source_id, batch_no, employee_id ORDER BY row_id DESC) = 1
