-- uses: clean_staged_batches
SELECT source_id, batch_no, ltrim(replace(replace(employee_id, '+', ''), '_', ''), '0') AS id_number,
       count(*) AS clean_rows,
       count(DISTINCT (first_name, last_name, email, job_title, phone_number, hire_date)) AS variants,
       count(DISTINCT email) AS emails, min(row_id) AS first_row_id
FROM clean_staged_batches GROUP BY ALL HAVING variants > 1
