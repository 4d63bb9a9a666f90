-- uses: surviving_rows, row_positions
SELECT row_id, source_id, batch_no, batch_index AS row_index, employee_id, first_name, last_name,
       email, job_title, phone_number, hire_date, user_id, sex, errors
FROM surviving_rows JOIN row_positions USING (row_id, is_valid)
WHERE NOT is_valid
