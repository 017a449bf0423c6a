-- uses: named_samples
SELECT *, count(*) OVER (PARTITION BY series_key, timestamp_ms) AS write_count
FROM named_samples
QUALIFY row_number() OVER (
    PARTITION BY series_key, timestamp_ms ORDER BY batch_id DESC, sample_value DESC NULLS LAST
) = 1
