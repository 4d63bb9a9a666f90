-- uses: surviving_rows, cell_failures, parse_dates
WITH failures AS (
    SELECT row_id, message_no, message FROM cell_failures
    WHERE NOT repaired AND NOT (
        rule = 'email'
        AND regexp_full_match(regexp_replace(value, '[\x{130}\x{131}\x{17f}\x{212a}]', 'a', 'g'),
                              '[A-Za-z0-9._%+''-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}'))
    UNION ALL
    SELECT row_id, 99, '''hire_date'' is not a valid date: ''' || hire_date || '''.'
    FROM surviving_rows JOIN parse_dates USING (row_id)
    WHERE parsed_date NOT BETWEEN DATE '1950-01-01' AND DATE '2025-12-31'
)
SELECT row_id, source_id, batch_no, if(count(message) = 0, 'clean', 'quarantine') AS destination,
       (count(message) = 0) <> is_valid AS moved,
       coalesce(string_agg(message, '; ' ORDER BY message_no), '') AS errors
FROM surviving_rows LEFT JOIN failures USING (row_id)
GROUP BY row_id, source_id, batch_no, is_valid
