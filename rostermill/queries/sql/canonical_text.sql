WITH numbers AS (
    SELECT row_id, CASE
        WHEN isnan(COLUMNS('emp_id|telephone')) THEN NULL
        WHEN isinf(COLUMNS('emp_id|telephone')) OR COLUMNS('emp_id|telephone') % 1 <> 0
            THEN COLUMNS('emp_id|telephone')::VARCHAR
        ELSE COLUMNS('emp_id|telephone')::HUGEINT::VARCHAR END
    FROM typed_rows
), texts AS (
    SELECT row_id, nullif(regexp_replace(COLUMNS('user_id|name|email|title'), '{padding}', '', 'g'), '')
    FROM typed_rows
)
SELECT row_id, emp_id, user_id, first_name, last_name, email_address, title, telephone
FROM numbers JOIN texts USING (row_id)
