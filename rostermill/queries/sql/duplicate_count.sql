-- uses: run_summary, clean_staged_batches
WITH exact AS (
    SELECT source_id, batch_no,
           count(*) - count(DISTINCT (employee_id, first_name, last_name, email, job_title,
                                      phone_number, hire_date, user_id, sex)) AS exact_duplicates
    FROM employee_rows GROUP BY ALL
), alike AS (
    SELECT source_id, batch_no,
           count(*) - count(DISTINCT (employee_id, first_name, last_name, email, job_title,
                                      phone_number, hire_date)) AS look_alikes
    FROM clean_staged_batches GROUP BY ALL
)
SELECT source_id, batch_no, exact_duplicates, duplicate_rows AS duplicates_removed,
       coalesce(look_alikes, 0) AS left_in_output
FROM run_summary JOIN exact USING (source_id, batch_no) LEFT JOIN alike USING (source_id, batch_no)
