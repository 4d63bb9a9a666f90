-- The first of each source's typed rows that are equal after stripping.
WITH comparable AS (
    SELECT row_id, source_id, hired, birth_date, is_active, weekly_hours,
           if(isnan(emp_id), NULL, emp_id) AS emp_id, if(isnan(telephone), NULL, telephone) AS telephone,
           regexp_replace(COLUMNS('user_id|name|email|title'), '{padding}', '', 'g')
    FROM typed_rows
)
SELECT min(row_id) AS row_id, * EXCLUDE (row_id) FROM comparable GROUP BY ALL
