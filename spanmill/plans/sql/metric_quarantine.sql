-- uses: message_points
SELECT request_id, metric_name, reason, count(*) AS reject_count
FROM (
    SELECT request_id, '' AS metric_name, 'bad_json' AS reason FROM metric_documents WHERE document IS NULL
    UNION ALL SELECT request_id, metric_name, 'unsupported_metric' FROM message_metrics WHERE metric_type IS NULL
    UNION ALL SELECT request_id, metric_name, fault FROM message_points WHERE fault IS NOT NULL
)
GROUP BY ALL
