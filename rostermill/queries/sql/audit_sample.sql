-- uses: surviving_rows
SELECT row_id, source_id, is_valid, errors, count(*) OVER (PARTITION BY source_id, is_valid) AS group_rows
FROM surviving_rows
QUALIFY row_number() OVER (PARTITION BY source_id, is_valid ORDER BY sha256(row_id::VARCHAR)) <= 5
