-- uses: stripped_rows
-- Every date text, with and without a trailing time, that one of the six forms can read.
WITH texts AS (
    SELECT hire_date AS text FROM stripped_rows
    UNION SELECT left(hire_date, 10) FROM stripped_rows
), forms(form_no, shape) AS (
    VALUES (1, '\d{4}-\d\d?-\d\d?'), (2, '\d\d?/\d\d?/\d{4}'),
           (3, '\d\d?/\d\d?/\d{4}'), (4, '\d{4}/\d\d?/\d\d?'),
           (5, '\d\d?-\d\d?-\d{4}'), (6, '\d\d?-\d\d?-\d{4}')
), tries AS (
    SELECT text, form_no,
           [try_strptime(text, '%Y-%m-%d'), try_strptime(text, '%m/%d/%Y'),
            try_strptime(text, '%d/%m/%Y'), try_strptime(text, '%Y/%m/%d'),
            try_strptime(text, '%d-%m-%Y'), try_strptime(text, '%m-%d-%Y')][form_no] AS reading
    FROM texts JOIN forms ON regexp_full_match(text, shape) AND NOT contains(text, '0000')
)
SELECT text, arg_min(reading, form_no)::DATE AS parsed_date, min(form_no) AS form_no
FROM tries WHERE reading IS NOT NULL GROUP BY text
