SELECT file_id, first_value(file_id) OVER same_bytes AS original_file_id,
       octet_length(payload) AS payload_bytes,
       source_id = first_value(source_id) OVER same_bytes AS same_source
FROM feed_files WHERE octet_length(payload) > 0
WINDOW same_bytes AS (PARTITION BY payload ORDER BY received_at, file_id)
QUALIFY file_id <> original_file_id
