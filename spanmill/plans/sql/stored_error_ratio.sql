-- uses: sample_steps
SELECT *, calls / 300 AS call_rate, errors / nullif(calls, 0) AS error_ratio
FROM (
    SELECT
        coalesce(tags['job'], '') AS job, time_bucket(INTERVAL 5 MINUTE, sample_ts) AS window_start,
        count(DISTINCT series_key) AS series_count, sum(increase) AS calls,
        sum(if(regexp_full_match(status, '[0-9]+') AND try_cast(status AS DOUBLE) >= 500, increase, 0)) AS errors
    FROM (SELECT *, tags['http_status_code'] AS status FROM sample_steps)
    WHERE metric_name = 'calls_total' AND increase IS NOT NULL
    GROUP BY ALL
)
