-- uses: span_rows
SELECT
    service_name, count(*) AS span_count, count(*) FILTER (delay < 0) AS early_count,
    count(*) FILTER (delay > 10000000) AS over_10s,
    count(*) FILTER (delay > 60000000) AS over_60s,
    count(*) FILTER (delay > 300000000) AS over_300s,
    list(delay ORDER BY delay)[(count(*) + 1) // 2] AS p50_us,
    list(delay ORDER BY delay)[(99 * count(*) + 99) // 100] AS p99_us,
    max(delay) AS max_us
FROM (
    SELECT *, epoch_us(arrival_ts) - (end_ns - (end_ns % 1000 + 1000) % 1000) // 1000 AS delay
    FROM span_rows WHERE end_ns IS NOT NULL
)
GROUP BY service_name
