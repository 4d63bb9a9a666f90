WITH judged AS (
    SELECT file_id, CASE
        WHEN coalesce(octet_length(payload), 0) = 0 THEN 'Empty file content received.'
        WHEN hex(payload) LIKE '504B0304%' THEN 'xlsx'
        WHEN hex(payload) LIKE 'D0CF11E0A1B11AE1%' THEN 'xls'
        WHEN lower(file_name) LIKE '%.xlsx' THEN 'xlsx'
        WHEN lower(file_name) LIKE '%.xls' THEN 'xls'
        WHEN lower(file_name) LIKE '%.csv' THEN 'csv'
        WHEN regexp_matches(hex(payload), '^(..)*00')
            THEN 'Unsupported binary format detected (null bytes present).'
        WHEN try(decode(payload)) IS NOT NULL THEN 'csv'
        ELSE 'Unsupported file type: format could not be detected.' END AS verdict
    FROM feed_files
)
SELECT file_id, if(length(verdict) <= 4, verdict, NULL) AS file_format,
       if(length(verdict) > 4, verdict, NULL) AS error
FROM judged
