-- uses: stored_samples
SELECT * FROM stored_samples WHERE isfinite(sample_value)
