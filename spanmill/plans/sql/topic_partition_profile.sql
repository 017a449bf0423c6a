SELECT
    topic_partition,
    count(*) AS message_count,
    sum(size)::BIGINT AS payload_bytes,
    max(size)::INT AS largest_bytes,
    count(DISTINCT log_offset) FILTER (behind_us > 0) AS offsets_behind,
    greatest(max(behind_us), 0) AS max_behind_us
FROM (
    SELECT
        topic_partition,
        log_offset,
        coalesce(strlen(payload), 0) AS size,
        max(epoch_us(arrival_ts)) OVER lower_offsets - epoch_us(arrival_ts) AS behind_us
    FROM trace_messages
    WINDOW lower_offsets AS (
        PARTITION BY topic_partition ORDER BY log_offset RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
GROUP BY topic_partition
