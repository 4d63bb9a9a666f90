-- uses: split_quarantine, stripped_cells, repaired_cells, cell_failures
WITH repaired AS (
    SELECT row_id,
           max(new.value) FILTER (column_name = 'employee_id') AS employee_id,
           max(new.value) FILTER (column_name = 'phone_number') AS phone_number,
           max(new.value) FILTER (column_name = 'hire_date') AS hire_date,
           (count(*) FILTER (new.value <> old.value))::INT AS repairs
    FROM repaired_cells AS new JOIN stripped_cells AS old USING (row_id, column_name)
    WHERE row_id IN (SELECT row_id FROM split_quarantine)
    GROUP BY row_id
), remaining AS (
    SELECT row_id, string_agg(message, '; ' ORDER BY message_no) AS messages
    FROM cell_failures WHERE repaired GROUP BY row_id
)
SELECT repaired.*, coalesce(messages, '') AS errors, messages IS NULL AS recovered
FROM repaired LEFT JOIN remaining USING (row_id)
