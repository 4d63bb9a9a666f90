-- uses: stripped_rows, date_readings
SELECT row_id, parsed_date, form_no FROM stripped_rows LEFT JOIN date_readings ON hire_date = text
