-- uses: cell_failures
WITH shapes AS (
    SELECT column_name AS field_name,
           regexp_replace(regexp_replace(value, '[0-9]', '9', 'g'), '[A-Za-z]+', 'a', 'g') AS shape,
           count(*) AS failed_rows, min(value) AS example
    FROM cell_failures WHERE rule <> 'required' AND NOT repaired GROUP BY ALL
)
SELECT field_name,
       (row_number() OVER (PARTITION BY field_name ORDER BY failed_rows DESC, shape))::INT AS place,
       shape, failed_rows, example
FROM shapes QUALIFY place <= 10
