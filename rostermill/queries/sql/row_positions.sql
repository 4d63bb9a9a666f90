-- uses: surviving_rows
SELECT row_id, is_valid,
       row_number() OVER (PARTITION BY source_id, batch_no ORDER BY row_id) - 1 AS batch_index,
       row_number() OVER (PARTITION BY source_id, batch_no, is_valid ORDER BY row_id) - 1 AS split_index,
       row_number() OVER (ORDER BY row_id) - 1 AS table_index
FROM surviving_rows
