-- uses: timed_spans
SELECT * FROM timed_spans WHERE kind = 2
