-- uses: clean_staged_batches, stripped_rows
WITH taken AS (
    SELECT row_id, clean.source_id, clean.batch_no, clean.hire_date AS parsed_date,
           contains(raw.hire_date, '/') AS slashed,
           regexp_split_to_array(raw.hire_date, '[-/]')::INT[] AS parts
    FROM clean_staged_batches AS clean JOIN stripped_rows AS raw USING (row_id)
    WHERE regexp_matches(raw.hire_date, '\d{4}$')
), evidence AS (
    SELECT *, count(*) FILTER (parts[1] > 12) OVER habit AS day_first_rows,
              count(*) FILTER (parts[2] > 12) OVER habit AS month_first_rows
    FROM taken WINDOW habit AS (PARTITION BY source_id, batch_no, slashed)
)
SELECT row_id, parsed_date, day_first_rows, month_first_rows,
       CASE WHEN day_first_rows > month_first_rows THEN make_date(parts[3], parts[2], parts[1])
            WHEN day_first_rows < month_first_rows THEN make_date(parts[3], parts[1], parts[2])
            ELSE parsed_date END AS suggested_date
FROM evidence WHERE parts[1] <> parts[2] AND parts[1] <= 12 AND parts[2] <= 12
