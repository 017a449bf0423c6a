-- uses: span_pairs
SELECT
    parent.service_name AS caller, child.service_name AS callee, call_type, count(*) AS pair_count,
    list(transit ORDER BY transit)[(count(*) + 1) // 2]::BIGINT AS transit_p50_ns,
    list(transit ORDER BY transit)[(95 * count(*) + 99) // 100]::BIGINT AS transit_p95_ns,
    count(*) FILTER (child.start_ns < parent.start_ns) AS early_count,
    greatest(max(parent.start_ns - child.start_ns), 0) AS max_early_ns
FROM (
    SELECT *, if(call_type = 'request', parent.duration - child.duration, child.start_ns - parent.end_ns) AS transit
    FROM span_pairs
)
GROUP BY 1, 2, 3
