-- uses: batch_rosters
WITH starts AS (
    SELECT * FROM batch_rosters
    QUALIFY details IS DISTINCT FROM lag(details) OVER (PARTITION BY source_id, employee_id ORDER BY batch_no)
)
SELECT * EXCLUDE (row_id, batch_no, details), (row_number() OVER timeline)::INT AS version_no,
       batch_no AS from_batch_no, lead(batch_no) OVER timeline AS to_batch_no
FROM starts WINDOW timeline AS (PARTITION BY source_id, employee_id ORDER BY batch_no)
