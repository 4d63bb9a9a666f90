-- uses: cell_failures
SELECT row_id, count(message) = 0 AS is_valid, count(message)::INT AS error_count,
       coalesce(string_agg(message, '; ' ORDER BY message_no), '') AS errors
FROM employee_rows LEFT JOIN (FROM cell_failures WHERE NOT repaired) USING (row_id)
GROUP BY row_id
