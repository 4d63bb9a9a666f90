-- uses: screen_urls, response_filenames
WITH RECURSIVE answers AS (
    SELECT *, CASE WHEN status_code IS NULL THEN 'the connection failed'
                   WHEN wait_ms > 15000 THEN 'the request timed out'
                   WHEN status_code BETWEEN 400 AND 599 THEN 'HTTP status ' || status_code END AS fault,
           if(fault IS NULL AND status_code IN (301, 302, 303, 307, 308), redirect_to, NULL) AS target
    FROM (SELECT *, unnest([1, 2, 3, 4]) AS attempt FROM http_replies)
    JOIN response_filenames USING (url, from_attempt)
    WHERE from_attempt <= attempt
    QUALIFY row_number() OVER (PARTITION BY url, attempt ORDER BY from_attempt DESC) = 1
), walk(request_id, attempt, url, hops) AS (
    SELECT request_id, unnest([1, 2, 3, 4]), url, 0
    FROM feed_urls JOIN screen_urls USING (request_id) WHERE fetchable
    UNION ALL
    SELECT request_id, attempt, target, hops + 1 FROM walk JOIN answers USING (url, attempt)
    WHERE target IS NOT NULL AND hops <= 30
), tries AS (
    SELECT request_id, attempt, coalesce(payload, ''::BLOB) AS body, file_name AS name,
           CASE WHEN hops > 30 THEN 'more than 30 redirects'
                WHEN from_attempt IS NULL THEN 'no reply' ELSE fault END AS last_error
    FROM walk LEFT JOIN answers USING (url, attempt)
    QUALIFY hops = max(hops) OVER (PARTITION BY request_id, attempt)
), decisive AS (
    SELECT * FROM tries WHERE last_error IS NULL OR attempt = 4
    QUALIFY attempt = min(attempt) OVER (PARTITION BY request_id)
)
SELECT request_id, fetchable AND last_error IS NULL AS fetched, coalesce(attempt, 0) AS attempts,
       if(fetched, octet_length(body), NULL) AS payload_bytes,
       if(fetched, sha256(body), NULL) AS payload_sha256, if(fetched, name, NULL) AS file_name,
       coalesce(error, 'Failed to download file from ''' || url
                       || ''' after 4 attempt(s). Last error: ' || last_error) AS error
FROM feed_urls JOIN screen_urls USING (request_id) LEFT JOIN decisive USING (request_id)
