-- uses: latest_rows
WITH winners AS (
    SELECT new.source_id, new.employee_id, new.first_name, new.last_name, new.email, new.job_title,
           new.phone_number, new.hire_date, new.batch_no,
           if(old.batch_no IS NULL, 'inserted', 'updated') AS action
    FROM latest_rows AS new LEFT JOIN staff_register AS old USING (source_id, employee_id)
    WHERE old.batch_no IS NULL OR new.batch_no > old.batch_no
)
SELECT * FROM winners
UNION ALL
SELECT *, 'kept' FROM staff_register ANTI JOIN winners USING (source_id, employee_id)
