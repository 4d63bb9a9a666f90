-- uses: stripped_rows
SELECT row_id, source_id, batch_no,
       unnest(['employee_id', 'first_name', 'last_name', 'email', 'job_title', 'phone_number',
               'hire_date', 'user_id', 'sex']) AS column_name,
       unnest([employee_id, first_name, last_name, email, job_title, phone_number,
               hire_date, user_id, sex]) AS value,
       unnest(range(9)) AS column_no
FROM stripped_rows
