-- uses: timed_spans
SELECT
    window_seconds, key_level, time_bucket(to_seconds(window_seconds), arrival_ts) AS window_start, service_name,
    if(key_level = 'full', span_kind, '*') AS span_kind, if(key_level = 'full', http_status, '*') AS http_status,
    count(*) AS span_count, sum(duration)::DECIMAL(38, 0) AS duration_ns
FROM (
    SELECT *, unnest(['full', 'service']) AS key_level
    FROM (SELECT *, unnest([60, 300, 3600]) AS window_seconds FROM timed_spans)
)
GROUP BY ALL
