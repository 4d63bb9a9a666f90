-- uses: surviving_rows
SELECT source_id, batch_no, sum(copies)::BIGINT AS total_rows,
       count(*) FILTER (is_valid) AS valid_rows, count(*) FILTER (NOT is_valid) AS invalid_rows,
       sum(copies - 1)::BIGINT AS duplicate_rows
FROM surviving_rows GROUP BY ALL
