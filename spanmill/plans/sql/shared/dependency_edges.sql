-- uses: span_pairs
SELECT parent.sent_service_name AS caller, child.sent_service_name AS callee, count(*) AS calls
FROM span_pairs
WHERE is_call AND caller <> callee
GROUP BY ALL
