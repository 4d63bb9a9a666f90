-- uses: surviving_rows, rule_positive_int
SELECT bad.row_id, bad.source_id, bad.batch_no, bad.employee_id, fix.row_id AS fixed_row_id,
       fix.batch_no AS fixed_batch_no, (fix.received_at::DATE - bad.received_at::DATE)::INT AS days_open
FROM surviving_rows AS bad
LEFT JOIN (FROM surviving_rows WHERE is_valid) AS fix
    ON fix.source_id = bad.source_id AND fix.employee_id = bad.employee_id AND fix.batch_no > bad.batch_no
WHERE NOT bad.is_valid AND bad.employee_id <> ''
  AND bad.row_id NOT IN (SELECT row_id FROM rule_positive_int)
QUALIFY row_number() OVER (PARTITION BY bad.row_id ORDER BY fix.batch_no, fix.row_id) = 1
