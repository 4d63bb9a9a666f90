-- uses: fetch_files
SELECT lower(regexp_extract(url, '://([^/?#]*)', 1)) AS host, count(*) AS requests,
       count(*) FILTER (fetched AND attempts = 1) AS first_try,
       count(*) FILTER (fetched AND attempts > 1) AS after_retry,
       count(*) FILTER (NOT fetched) AS failed, sum(attempts)::BIGINT AS attempts,
       coalesce(sum(payload_bytes), 0)::BIGINT AS bytes_fetched
FROM feed_urls JOIN fetch_files USING (request_id) WHERE attempts > 0 GROUP BY host
