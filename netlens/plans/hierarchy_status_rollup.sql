-- Worst state, descendant count and down hosts at or below every node of the resource tree.
WITH n AS ({{resource_hierarchy}}),
pairs AS (
    SELECT a.path, a.level, d.level AS dlevel, d.state, d.path = a.path AS self
    FROM n a JOIN n d ON d.path = a.path OR starts_with(d.path, a.path || '/')
)
SELECT path, level,
    CASE max(CASE state WHEN 'down' THEN 3 WHEN 'degraded' THEN 2 WHEN 'ok' THEN 1 END)
        WHEN 3 THEN 'down' WHEN 2 THEN 'degraded' WHEN 1 THEN 'ok' END AS rollup_state,
    count(*) FILTER (WHERE NOT self) AS descendants,
    count(*) FILTER (WHERE dlevel = 5 AND state = 'down') AS down_hosts
FROM pairs GROUP BY path, level
