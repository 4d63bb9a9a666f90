-- uses: batch_rosters
WITH steps AS (
    SELECT *, lag(batch_no) OVER (PARTITION BY source_id ORDER BY batch_no) AS previous_batch_no
    FROM (SELECT DISTINCT source_id, batch_no FROM employee_rows)
    QUALIFY previous_batch_no IS NOT NULL
), current AS (
    SELECT steps.*, employee_id, details AS new FROM steps JOIN batch_rosters USING (source_id, batch_no)
), previous AS (
    SELECT steps.*, employee_id, details AS old FROM steps JOIN batch_rosters AS roster
        ON roster.source_id = steps.source_id AND roster.batch_no = steps.previous_batch_no
)
SELECT source_id, batch_no, employee_id, previous_batch_no,
       CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change_kind,
       CASE WHEN change_kind = 'changed' THEN array_to_string(list_filter(
           ['first_name', 'last_name', 'email', 'job_title', 'phone_number', 'hire_date'],
           lambda name, i: old[i] IS DISTINCT FROM new[i]), ',') END AS changed_fields
FROM current FULL JOIN previous USING (source_id, batch_no, previous_batch_no, employee_id)
WHERE old IS DISTINCT FROM new
