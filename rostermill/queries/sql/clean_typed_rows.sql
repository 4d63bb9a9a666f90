-- uses: canonical_text, typed_survivors
SELECT row_id, source_id, emp_id AS employee_id, first_name, last_name, email_address AS email,
       title AS job_title, telephone AS phone_number, hired::DATE AS hire_date
FROM (SELECT row_id, source_id, hired FROM typed_survivors) JOIN canonical_text USING (row_id)
WHERE regexp_full_match(emp_id, '[1-9][0-9]*')
  AND first_name IS NOT NULL AND last_name IS NOT NULL AND title IS NOT NULL AND hired IS NOT NULL
  AND regexp_full_match(regexp_replace(email_address, '[\x{130}\x{131}\x{17f}\x{212a}]', 'a', 'g'),
                        '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}')
  AND (telephone IS NULL OR regexp_full_match(telephone, '[0-9.-]{7,20}'))
