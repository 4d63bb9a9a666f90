SELECT DISTINCT url, from_attempt,
    nullif(regexp_extract(content_disposition, 'filename=["'']?([^"'';{whitespace}]+)', 1), '') AS file_name
FROM http_replies
