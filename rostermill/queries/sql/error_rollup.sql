-- uses: surviving_rows, cell_failures
WITH broken AS (
    SELECT if(rule = 'required', 'required_' || column_name, rule) AS rule_name,
           coalesce(country, '(unknown)') AS place, strftime(received_at, '%Y-%m') AS month,
           error_count, source_id
    FROM surviving_rows JOIN cell_failures USING (row_id, source_id)
    LEFT JOIN feed_sources USING (source_id)
    WHERE NOT repaired
)
SELECT rule_name, coalesce(place, '(all)') AS country, coalesce(month, '(all)') AS received_month,
       count(*) AS failed_rows, count(*) FILTER (error_count = 1) AS sole_cause_rows,
       count(DISTINCT source_id) AS sources
FROM broken GROUP BY rule_name, ROLLUP (place, month)
