-- uses: named_samples
WITH series AS (
    SELECT *, count(*) OVER (PARTITION BY metric_name) AS metric_series
    FROM (SELECT DISTINCT metric_name, label_set FROM named_samples)
), counted AS (
    SELECT metric_name, pair.name AS label_name, metric_series, pair.value AS text, count(*) AS n
    FROM (SELECT *, unnest(label_set) AS pair FROM series) GROUP BY ALL
)
SELECT metric_name, label_name, metric_series, sum(n)::BIGINT AS labelled_series, count(*) AS distinct_values,
    first(text ORDER BY n DESC, text) AS top_value, max(n) AS top_value_series
FROM counted GROUP BY ALL
