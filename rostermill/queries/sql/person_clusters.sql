-- uses: latest_rows
WITH RECURSIVE contacts AS (
    SELECT row_id, lower(email) AS contact FROM latest_rows
    UNION ALL
    SELECT row_id, regexp_replace(phone_number, '[^0-9]', '', 'g') AS digits
    FROM latest_rows WHERE length(digits) >= 7
), personal AS (
    SELECT * FROM contacts QUALIFY count(*) OVER (PARTITION BY contact) <= 10
), links AS (
    SELECT DISTINCT one.row_id AS one, other.row_id AS other
    FROM personal AS one JOIN personal AS other USING (contact)
), reach(row_id, reached) AS (
    SELECT row_id, row_id FROM latest_rows
    UNION
    SELECT row_id, other FROM reach JOIN links ON one = reached
)
SELECT row_id, source_id, employee_id, min(reached) AS cluster_id, count(*) AS cluster_size
FROM latest_rows JOIN reach USING (row_id) GROUP BY ALL
