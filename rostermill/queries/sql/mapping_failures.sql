-- uses: stripped_cells, typed_records
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY source_id, batch_no ORDER BY row_id) - 1 AS row_position
    FROM employee_rows
), gaps AS (
    SELECT row_id, arg_min(column_name, column_no) AS field FROM stripped_cells
    WHERE column_no < 5 AND coalesce(value, '') = '' GROUP BY row_id
)
SELECT row_id, source_id, batch_no, row_position,
       coalesce('''' || field || ''' is missing or empty in row.',
                'Cannot parse date from value: ' || coalesce('''' || hire_date || '''', 'None')) AS error
FROM numbered LEFT JOIN gaps USING (row_id)
WHERE row_id NOT IN (SELECT row_id FROM typed_records)
