-- Every switch datapath id in controller responses with its box and the number of responses naming it.
WITH m AS (SELECT DISTINCT msg_id, topic, value FROM telemetry_messages
           WHERE topic IN ('sdn-flows', 'sdn-stats', 'sdn-links')),
ok AS (SELECT * FROM m WHERE json_valid(value) AND json_type(value) = 'OBJECT'),
rules AS (
    SELECT msg_id, json_extract_string(unnest(from_json(json_extract(value, '$.flowConfig'), '["json"]')), '$.node.id') AS node
    FROM ok WHERE topic = 'sdn-flows' AND json_type(value, '$.flowConfig') = 'ARRAY'
),
stats AS (
    SELECT msg_id, json_extract_string(unnest(from_json(json_extract(value, '$.flowStatistics'), '["json"]')), '$.node.id') AS node
    FROM ok WHERE topic = 'sdn-stats' AND json_type(value, '$.flowStatistics') = 'ARRAY'
),
edges AS (
    SELECT msg_id, unnest(from_json(json_extract(value, '$.edgeProperties'), '["json"]')) AS e
    FROM ok WHERE topic = 'sdn-links' AND json_type(value, '$.edgeProperties') = 'ARRAY'
),
nodes AS (
    SELECT * FROM rules UNION ALL SELECT * FROM stats
    UNION ALL SELECT msg_id, json_extract_string(e, '$.edge.headNodeConnector.node.id') FROM edges
    UNION ALL SELECT msg_id, json_extract_string(e, '$.edge.tailNodeConnector.node.id') FROM edges
),
sw AS (SELECT datapath_id, min(boxname) AS boxname FROM boxes WHERE datapath_id IS NOT NULL GROUP BY datapath_id)
SELECT n.node, coalesce(sw.boxname, '') AS box, count(DISTINCT n.msg_id) AS responses
FROM nodes n LEFT JOIN sw ON n.node = sw.datapath_id WHERE n.node IS NOT NULL GROUP BY n.node, sw.boxname
