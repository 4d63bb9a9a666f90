SELECT request_id, coalesce(url LIKE 'http://%' OR url LIKE 'https://%', false) AS fetchable,
       if(fetchable, NULL, 'Invalid URL scheme: ''' || coalesce(url, 'None') || '''') AS error
FROM feed_urls
