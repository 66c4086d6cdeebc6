-- Switch-to-switch links of the controller topology responses with the boxes at both ends.
WITH m AS (SELECT DISTINCT msg_id, msg_key, arrival_ts, value FROM telemetry_messages WHERE topic = 'sdn-links'),
e AS (
    SELECT msg_id, msg_key, arrival_ts,
        unnest(from_json(json_extract(value, '$.edgeProperties'), '["json"]')) AS x,
        generate_subscripts(from_json(json_extract(value, '$.edgeProperties'), '["json"]'), 1) - 1 AS position
    FROM m WHERE json_valid(value) AND json_type(value) = 'OBJECT' AND json_type(value, '$.edgeProperties') = 'ARRAY'
),
sw AS (SELECT datapath_id, min(boxname) AS boxname FROM boxes WHERE datapath_id IS NOT NULL GROUP BY datapath_id),
l AS (
    SELECT msg_id, position, arrival_ts AS poll_ts, msg_key AS controller,
        json_extract_string(x, '$.properties.name.value') AS port_name,
        json_extract_string(x, '$.edge.headNodeConnector.node.id') AS head_node,
        json_extract_string(x, '$.edge.tailNodeConnector.node.id') AS tail_node
    FROM e
)
SELECT l.msg_id, l.position::INTEGER AS position, l.poll_ts, l.controller, l.port_name, l.head_node, l.tail_node,
    coalesce(h.boxname, '') AS head_box, coalesce(t.boxname, '') AS tail_box
FROM l LEFT JOIN sw h ON l.head_node = h.datapath_id LEFT JOIN sw t ON l.tail_node = t.datapath_id
