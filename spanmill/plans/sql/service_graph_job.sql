-- uses: message_calls
SELECT time_bucket(INTERVAL 15 SECOND, start_ts) AS window_start, caller, callee, count(*) AS call_count,
    count(*) FILTER (failed) AS failed_count, sum(parent_ns)::BIGINT AS caller_ns, sum(child_ns)::BIGINT AS callee_ns
FROM message_calls GROUP BY ALL
