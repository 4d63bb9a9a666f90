-- uses: stripped_rows
SELECT min(row_id) AS row_id, * EXCLUDE (row_id, exported_at, received_at), count(*) AS copies
FROM stripped_rows GROUP BY ALL
