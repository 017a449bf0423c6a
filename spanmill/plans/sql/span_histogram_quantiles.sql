-- uses: requests
WITH buckets AS (
    SELECT
        *,
        [0, 0.1, 1, 2, 6, 10, 100, 250][bucket_index + 1]::DOUBLE AS low,
        [0.1, 1, 2, 6, 10, 100, 250, 250][bucket_index + 1]::DOUBLE AS high,
        sum(own) OVER (PARTITION BY service_name, window_start ORDER BY bucket_index) - own AS earlier,
        (sum(own) OVER (PARTITION BY service_name, window_start))::BIGINT AS request_count
    FROM (
        SELECT service_name, time_bucket(INTERVAL 5 MINUTE, arrival_ts) AS window_start, bucket_index, count(*) AS own
        FROM requests GROUP BY ALL
    )
), estimates AS (
    SELECT *, low + (high - low) * (q * request_count / 100 - earlier) / own AS estimate
    FROM (SELECT *, unnest([50, 90, 99]) AS q FROM buckets)
    WHERE 100 * earlier < q * request_count AND q * request_count <= 100 * (earlier + own)
)
SELECT service_name, window_start, request_count, max(estimate) FILTER (q = 50) AS p50_ms,
    max(estimate) FILTER (q = 90) AS p90_ms, max(estimate) FILTER (q = 99) AS p99_ms
FROM estimates GROUP BY ALL
