-- uses: stripped_cells
SELECT source_id, batch_no, column_name, count(*) FILTER (value IS NULL) AS null_cells,
       count(*) FILTER (value = '') AS blank_cells, count(*) FILTER (value <> '') AS present_cells
FROM stripped_cells GROUP BY ALL
