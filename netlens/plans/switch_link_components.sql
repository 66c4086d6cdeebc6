-- Connected components of the controller-reported switch links (undirected), labelled by their smallest node.
WITH RECURSIVE m AS (SELECT DISTINCT msg_id, value FROM telemetry_messages WHERE topic = 'sdn-links'),
e AS (
    SELECT unnest(from_json(json_extract(value, '$.edgeProperties'), '["json"]')) AS x
    FROM m WHERE json_valid(value) AND json_type(value) = 'OBJECT' AND json_type(value, '$.edgeProperties') = 'ARRAY'
),
pairs AS (
    SELECT json_extract_string(x, '$.edge.headNodeConnector.node.id') AS a,
        json_extract_string(x, '$.edge.tailNodeConnector.node.id') AS b FROM e
),
edges AS (
    SELECT a, b FROM pairs WHERE a IS NOT NULL AND b IS NOT NULL
    UNION SELECT b, a FROM pairs WHERE a IS NOT NULL AND b IS NOT NULL
),
reach(node, start) AS (
    SELECT DISTINCT a, a FROM edges
    UNION
    SELECT e.b, r.start FROM reach r JOIN edges e ON e.a = r.node
),
comp AS (SELECT node, min(start) AS component FROM reach GROUP BY node)
SELECT node, component, count(*) OVER (PARTITION BY component) AS size FROM comp
