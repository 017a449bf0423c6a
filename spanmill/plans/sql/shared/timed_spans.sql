-- uses: span_rows
SELECT * FROM span_rows WHERE duration IS NOT NULL
