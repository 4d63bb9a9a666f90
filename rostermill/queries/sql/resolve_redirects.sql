-- uses: screen_urls
WITH RECURSIVE first_replies AS (
    SELECT DISTINCT url, status_code,
           if(status_code IN (301, 302, 303, 307, 308), redirect_to, NULL) AS target
    FROM http_replies WHERE from_attempt = 1
), walk(request_id, url, hops) AS (
    SELECT request_id, url, 0 FROM feed_urls JOIN screen_urls USING (request_id) WHERE fetchable
    UNION ALL
    SELECT request_id, target, hops + 1 FROM walk JOIN first_replies USING (url)
    WHERE target IS NOT NULL AND hops <= 30
), ends AS (
    SELECT * FROM walk WHERE hops > 0 QUALIFY hops = max(hops) OVER (PARTITION BY request_id)
)
SELECT request_id, hops <= 30 AS resolved, if(resolved, url, NULL) AS final_url,
       if(resolved, hops, NULL) AS hops, if(resolved, status_code, NULL) AS final_status
FROM ends LEFT JOIN first_replies USING (url)
