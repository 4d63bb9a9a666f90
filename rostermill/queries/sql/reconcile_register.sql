-- uses: batch_rosters, newest_batches, surviving_rows
WITH roster AS (
    SELECT source_id, employee_id, details AS new
    FROM batch_rosters SEMI JOIN newest_batches USING (source_id, batch_no)
), register AS (
    SELECT source_id, employee_id,
           [first_name, last_name, email, job_title, phone_number, hire_date::VARCHAR] AS old
    FROM staff_register SEMI JOIN newest_batches USING (source_id)
), rejected AS (
    SELECT DISTINCT source_id, employee_id, true AS was_rejected
    FROM surviving_rows SEMI JOIN newest_batches USING (source_id, batch_no) WHERE NOT is_valid
), compared AS (
    SELECT * FROM roster FULL JOIN register USING (source_id, employee_id) WHERE old IS DISTINCT FROM new
)
SELECT source_id, employee_id,
       CASE WHEN old IS NULL THEN 'not_registered' WHEN new IS NOT NULL THEN 'differs'
            WHEN was_rejected THEN 'quarantined' ELSE 'not_in_feed' END AS finding,
       CASE WHEN finding = 'differs' THEN array_to_string(list_filter(
           ['first_name', 'last_name', 'email', 'job_title', 'phone_number', 'hire_date'],
           lambda name, i: old[i] IS DISTINCT FROM new[i]), ',') END AS changed_fields
FROM compared LEFT JOIN rejected USING (source_id, employee_id)
