-- uses: stripped_rows
SELECT * EXCLUDE (source_id, batch_no, exported_at, received_at) FROM stripped_rows
