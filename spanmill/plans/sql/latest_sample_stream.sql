-- uses: stored_samples
SELECT series_key, timestamp_ms, batch_id, if(isfinite(sample_value), sample_value, NULL) AS sample_value,
    NOT coalesce(isfinite(sample_value), false) AS is_stale
FROM stored_samples
QUALIFY timestamp_ms = max(timestamp_ms) OVER (PARTITION BY series_key)
