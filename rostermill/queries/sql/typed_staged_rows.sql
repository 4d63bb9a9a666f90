-- uses: stripped_rows, parse_dates
SELECT row_id, source_id, batch_no, employee_id, first_name, last_name, email, job_title,
       nullif(phone_number, '') AS phone_number, parsed_date AS hire_date
FROM stripped_rows JOIN parse_dates USING (row_id)
