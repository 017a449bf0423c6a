-- uses: named_samples
SELECT
    series_key, count(*) FILTER (behind IS NULL OR behind < 0) AS admitted_count,
    count(*) FILTER (behind = 0) AS duplicate_count, count(*) FILTER (behind > 0) AS out_of_order_count,
    max(timestamp_ms) AS newest_ms, greatest(max(behind), 0) AS max_behind_ms
FROM (
    SELECT *, max(timestamp_ms) OVER (
        PARTITION BY series_key ORDER BY arrival_ts, batch_id, timestamp_ms
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) - timestamp_ms AS behind
    FROM named_samples
)
GROUP BY ALL
