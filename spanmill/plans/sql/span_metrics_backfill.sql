-- uses: span_flushes
SELECT * FROM span_flushes
