-- uses: canonical_text, typed_survivors, clean_typed_rows
WITH rejected AS (
    SELECT row_id, source_id, texts.emp_id AS employee_id, kept.first_name, kept.last_name,
           kept.email_address AS email, kept.title AS job_title, texts.telephone AS phone_number,
           hired::DATE AS hire_date, kept.user_id, birth_date, is_active, weekly_hours
    FROM typed_survivors AS kept JOIN canonical_text AS texts USING (row_id)
    WHERE row_id NOT IN (SELECT row_id FROM clean_typed_rows)
)
SELECT rejected.*, concat_ws('; ',
    if(employee_id IS NULL, '''employee_id' || required, NULL),
    if(coalesce(first_name, '') = '', '''first_name' || required, NULL),
    if(coalesce(last_name, '') = '', '''last_name' || required, NULL),
    if(coalesce(email, '') = '', '''email' || required, NULL),
    if(coalesce(job_title, '') = '', '''job_title' || required, NULL),
    if(hire_date IS NULL, '''hire_date' || required, NULL),
    if(NOT regexp_full_match(employee_id, '[1-9][0-9]*'),
       '''employee_id'' must be a positive integer, got: '
       || regexp_replace(employee_id, '^-?[0-9]+$', '''\0''') || '.', NULL),
    if(NOT regexp_full_match(regexp_replace(email, '[\x{130}\x{131}\x{17f}\x{212a}]', 'a', 'g'),
                             '|[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}'),
       '''email'' is invalid: ''' || email || '''.', NULL),
    if(NOT regexp_full_match(phone_number, '[0-9.-]{7,20}'),
       '''phone_number'' is invalid: ' || regexp_replace(phone_number, '^-?[0-9]+$', '''\0''') || '.', NULL)
) AS errors
FROM rejected, (SELECT ''' is required but missing or empty.' AS required)
