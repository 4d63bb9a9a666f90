-- uses: dedup_rows, annotate_errors
SELECT * FROM dedup_rows
JOIN annotate_errors USING (row_id)
JOIN (SELECT row_id, received_at FROM employee_rows) USING (row_id)
