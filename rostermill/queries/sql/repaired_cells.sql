-- uses: stripped_cells
SELECT * REPLACE (CASE column_name
    WHEN 'employee_id' THEN regexp_replace(value, '^([0-9]+)\.0+$', '\1')
    WHEN 'phone_number' THEN regexp_replace(value, '^([0-9+(). -]*[0-9]) ?(x|ext\.) ?[0-9]+$', '\1')
    WHEN 'hire_date' THEN regexp_replace(value, '^(\d{4}-\d\d-\d\d)[ T]\d\d:\d\d:\d\d$', '\1')
    ELSE value END AS value)
FROM stripped_cells
