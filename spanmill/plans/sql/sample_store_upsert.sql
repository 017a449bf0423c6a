-- uses: named_samples
WITH ranked AS (
    SELECT *, dense_rank() OVER (ORDER BY batch_id, sample_value NULLS FIRST) AS strength FROM named_samples
), candidates AS (
    SELECT time_bucket(INTERVAL 20 MINUTE, arrival_ts) AS load_start, sample_ts::DATE AS sample_date, series_key,
        timestamp_ms, max(strength) AS offered
    FROM ranked GROUP BY ALL
), compared AS (
    SELECT *, max(offered) OVER (
        PARTITION BY series_key, timestamp_ms ORDER BY load_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS held
    FROM candidates
)
SELECT *, (sum(inserted_count) OVER (PARTITION BY sample_date ORDER BY load_start))::BIGINT AS rows_after
FROM (
    SELECT load_start, sample_date, count(*) FILTER (held IS NULL) AS inserted_count,
        count(*) FILTER (offered > held) AS replaced_count, count(*) FILTER (offered <= held) AS ignored_count
    FROM compared GROUP BY ALL
)
