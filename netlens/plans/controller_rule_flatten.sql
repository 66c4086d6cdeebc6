-- One row per configured rule of the controller flow-rule responses, with the switch's box.
WITH m AS (SELECT DISTINCT msg_id, msg_key, arrival_ts, value FROM telemetry_messages WHERE topic = 'sdn-flows'),
e AS (
    SELECT msg_id, msg_key, arrival_ts,
        unnest(from_json(json_extract(value, '$.flowConfig'), '["json"]')) AS r,
        generate_subscripts(from_json(json_extract(value, '$.flowConfig'), '["json"]'), 1) - 1 AS position
    FROM m WHERE json_valid(value) AND json_type(value) = 'OBJECT' AND json_type(value, '$.flowConfig') = 'ARRAY'
),
sw AS (SELECT datapath_id, min(boxname) AS boxname FROM boxes WHERE datapath_id IS NOT NULL GROUP BY datapath_id)
SELECT e.msg_id, e.position::INTEGER AS position, e.arrival_ts AS poll_ts, e.msg_key AS controller,
    json_extract_string(r, '$.node.id') AS node, coalesce(sw.boxname, '') AS box,
    json_extract_string(r, '$.name') AS name, json_extract_string(r, '$.installInHw') AS install_in_hw,
    json_extract_string(r, '$.ingressPort') AS ingress_port,
    array_to_string(from_json(json_extract(r, '$.actions'), '["varchar"]'), ',') AS actions
FROM e LEFT JOIN sw ON json_extract_string(r, '$.node.id') = sw.datapath_id
