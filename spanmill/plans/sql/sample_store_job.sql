-- uses: stored_samples
SELECT sample_ts::DATE AS sample_date, series_key, timestamp_ms,
    if(isfinite(sample_value), sample_value, NULL) AS sample_value, batch_id, write_count
FROM stored_samples
