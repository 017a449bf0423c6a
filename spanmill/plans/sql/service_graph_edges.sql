-- uses: span_pairs
SELECT
    date_trunc('minute', make_timestamp((child.start_ns - (child.start_ns % 1000 + 1000) % 1000) // 1000))
        AS window_start,
    parent.service_name AS caller, child.service_name AS callee, call_type, count(*) AS call_count,
    count(*) FILTER (2 IN (parent.status_code, child.status_code)) AS failed_count,
    sum(parent.duration)::BIGINT AS caller_ns, sum(child.duration)::BIGINT AS callee_ns,
    max(child.duration)::BIGINT AS callee_max_ns
FROM span_pairs WHERE is_call GROUP BY ALL
