-- uses: stripped_cells, repaired_cells, date_readings
-- The rule that each cell breaks, as delivered and after repair.
WITH cells AS (
    SELECT *, false AS repaired FROM stripped_cells UNION ALL SELECT *, true FROM repaired_cells
), judged AS (
    SELECT *, CASE
        WHEN coalesce(value, '') = '' THEN
            CASE WHEN column_name NOT IN ('phone_number', 'user_id', 'sex') THEN 'required' END
        WHEN column_name = 'employee_id'
            AND NOT (regexp_full_match(value, '\+?[0-9]+(_[0-9]+)*') AND regexp_matches(value, '[1-9]'))
            THEN 'positive_int'
        WHEN column_name = 'email'
            AND NOT regexp_full_match(regexp_replace(value, '[\x{130}\x{131}\x{17f}\x{212a}]', 'a', 'g'),
                                      '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}')
            THEN 'email'
        WHEN column_name = 'phone_number'
            AND NOT regexp_full_match(value, '\+?[\p{Nd}{whitespace}.()-]{7,20}')
            THEN 'phone'
        WHEN column_name = 'hire_date' AND value NOT IN (SELECT text FROM date_readings) THEN 'date'
    END AS rule
    FROM cells
)
SELECT *, if(rule = 'required', 0, 10) + column_no AS message_no,
       '''' || column_name || ''' ' || CASE rule
           WHEN 'required' THEN 'is required but missing or empty.'
           WHEN 'positive_int' THEN 'must be a positive integer, got: ''' || value || '''.'
           WHEN 'date' THEN 'is not a valid date: ''' || value || '''.'
           ELSE 'is invalid: ''' || value || '''.'
       END AS message
FROM judged WHERE rule IS NOT NULL
