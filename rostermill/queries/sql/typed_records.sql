-- uses: typed_staged_rows
SELECT * EXCLUDE (source_id, batch_no) FROM typed_staged_rows
WHERE employee_id <> '' AND first_name <> '' AND last_name <> '' AND email <> '' AND job_title <> ''
  AND hire_date IS NOT NULL
