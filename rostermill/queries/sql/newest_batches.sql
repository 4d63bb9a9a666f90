SELECT source_id, max(batch_no) AS batch_no FROM employee_rows GROUP BY source_id
