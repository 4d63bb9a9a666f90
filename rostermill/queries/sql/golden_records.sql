-- uses: person_clusters, latest_rows
WITH members AS (
    SELECT latest_rows.*, cluster_id,
           row_number() OVER (PARTITION BY cluster_id ORDER BY received_at DESC, row_id DESC) AS age
    FROM latest_rows JOIN person_clusters USING (row_id) JOIN employee_rows USING (row_id)
)
SELECT cluster_id, arg_min(first_name, age) AS first_name, arg_min(last_name, age) AS last_name,
       arg_min(email, age) AS email, arg_min(job_title, age) AS job_title,
       arg_min(phone_number, age) FILTER (phone_number IS NOT NULL) AS phone_number,
       min(hire_date) AS first_hire_date, count(*) AS members, count(DISTINCT source_id) AS sources
FROM members GROUP BY cluster_id
