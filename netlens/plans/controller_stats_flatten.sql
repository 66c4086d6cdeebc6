-- One row per switch flow of the controller statistics responses.
WITH m AS (SELECT DISTINCT msg_id, msg_key, arrival_ts, value FROM telemetry_messages WHERE topic = 'sdn-stats'),
n AS (
    SELECT msg_id, msg_key, arrival_ts,
        unnest(from_json(json_extract(value, '$.flowStatistics'), '["json"]')) AS node,
        generate_subscripts(from_json(json_extract(value, '$.flowStatistics'), '["json"]'), 1) - 1 AS node_pos
    FROM m WHERE json_valid(value) AND json_type(value) = 'OBJECT' AND json_type(value, '$.flowStatistics') = 'ARRAY'
),
s AS (
    SELECT msg_id, msg_key, arrival_ts, node_pos, json_extract_string(node, '$.node.id') AS node_id,
        unnest(from_json(json_extract(node, '$.flowStatistic'), '["json"]')) AS st,
        generate_subscripts(from_json(json_extract(node, '$.flowStatistic'), '["json"]'), 1) - 1 AS stat_pos
    FROM n WHERE json_type(node, '$.flowStatistic') = 'ARRAY'
),
sw AS (SELECT datapath_id, min(boxname) AS boxname FROM boxes WHERE datapath_id IS NOT NULL GROUP BY datapath_id)
SELECT s.msg_id, s.node_pos::INTEGER AS node_pos, s.stat_pos::INTEGER AS stat_pos, s.arrival_ts AS poll_ts,
    s.msg_key AS controller, s.node_id AS node, coalesce(sw.boxname, '') AS box,
    (SELECT json_extract_string(f, '$.value') FROM (SELECT unnest(from_json(json_extract(s.st, '$.flow.match.matchField'), '["json"]')) AS f)
     WHERE json_extract_string(f, '$.type') = 'IN_PORT' LIMIT 1) AS in_port,
    array_to_string(list_transform(from_json(json_extract(s.st, '$.flow.actions'), '["json"]'),
                                   lambda a: json_extract_string(a, '$.type')), ',') AS action_types,
    TRY_CAST(json_extract_string(s.st, '$.packetCount') AS BIGINT) AS packet_count,
    TRY_CAST(json_extract_string(s.st, '$.byteCount') AS BIGINT) AS byte_count,
    TRY_CAST(json_extract_string(s.st, '$.durationSeconds') AS BIGINT) AS duration_seconds
FROM s LEFT JOIN sw ON s.node_id = sw.datapath_id
