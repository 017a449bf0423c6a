-- uses: dependency_paths
WITH RECURSIVE members AS (
    SELECT service_name, min(mate) AS group_name, count(DISTINCT mate) AS group_size
    FROM (
        SELECT unnest([caller, callee]) AS service_name, unnest([caller, callee]) AS mate FROM dependency_edges
        UNION ALL
        SELECT there.caller, there.callee
        FROM dependency_paths there
        JOIN dependency_paths back ON back.caller = there.callee AND back.callee = there.caller
    )
    GROUP BY ALL
), heights AS (
    SELECT group_name, 0 AS height FROM members
    UNION
    SELECT calling.group_name, height + 1
    FROM heights
    JOIN members reached USING (group_name)
    JOIN dependency_edges ON callee = reached.service_name
    JOIN members calling ON calling.service_name = caller AND calling.group_name <> reached.group_name
)
SELECT service_name, group_name, group_size, max(height) AS layer
FROM members JOIN heights USING (group_name) GROUP BY ALL
