-- uses: dependency_edges
WITH RECURSIVE walks AS (
    SELECT caller, callee, 1 AS hops FROM dependency_edges
    UNION
    SELECT w.caller, e.callee, w.hops + 1
    FROM walks w JOIN dependency_edges e ON e.caller = w.callee
    WHERE w.hops < (SELECT count(DISTINCT caller) FROM dependency_edges)
)
SELECT caller, callee, min(hops) AS hops FROM walks WHERE caller <> callee GROUP BY ALL
