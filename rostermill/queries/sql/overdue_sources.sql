WITH days AS (
    SELECT source_id, received_at::DATE AS day FROM feed_files
    UNION SELECT source_id, received_at::DATE FROM legacy_workbooks
    UNION SELECT source_id, received_at::DATE FROM sheet_headers
    UNION SELECT source_id, min(received_at)::DATE FROM employee_rows GROUP BY source_id, batch_no
), gaps AS (
    SELECT *, day - lag(day) OVER (PARTITION BY source_id ORDER BY day) AS gap FROM days
)
SELECT source_id, count(day) AS delivery_days, max(day) AS last_day,
       ((SELECT max(day) FROM days) - max(day))::INT AS silent_days, median(gap)::DOUBLE AS usual_gap_days,
       CASE WHEN count(day) = 0 THEN 'never'
            WHEN count(day) = 1 THEN 'once'
            WHEN (SELECT max(day) FROM days) - max(day) > 2 * median(gap) THEN 'overdue'
            ELSE 'on_time' END AS status
FROM feed_sources LEFT JOIN gaps USING (source_id)
GROUP BY source_id
