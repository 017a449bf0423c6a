-- uses: accepted_spans
WITH starts AS (
    SELECT topic_partition, coalesce(max(log_offset) FILTER (arrival_ts < '2024-01-02') + 1, 0) AS start_offset
    FROM trace_documents GROUP BY ALL
)
SELECT
    s.topic_partition, start_offset, coalesce(max(log_offset) + 1, start_offset) AS next_offset,
    count(message_id) AS message_count, count(message_id) - count(document) AS unreadable_count,
    coalesce(sum(accepted), 0)::BIGINT AS span_count, next_offset - start_offset - message_count AS skipped_offsets
FROM starts s
LEFT JOIN trace_documents d ON d.topic_partition = s.topic_partition AND log_offset >= start_offset
LEFT JOIN (SELECT message_id, count(*) AS accepted FROM accepted_spans GROUP BY ALL) USING (message_id)
GROUP BY 1, 2
