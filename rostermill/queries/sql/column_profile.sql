-- uses: stripped_cells
WITH counted AS (
    SELECT source_id, column_name, value, count(*) AS cells
    FROM stripped_cells WHERE value <> '' GROUP BY ALL
)
SELECT source_id, column_name, coalesce(sum(cells), 0)::BIGINT AS present_cells,
       count(value) AS distinct_values, min(length(value))::INT AS min_length,
       max(length(value))::INT AS max_length, first(value ORDER BY cells DESC, value) AS top_value,
       coalesce(max(cells), 0) AS top_count
FROM (SELECT DISTINCT source_id, column_name FROM stripped_cells)
LEFT JOIN counted USING (source_id, column_name)
GROUP BY ALL
