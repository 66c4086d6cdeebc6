-- Sampled flows with envelope protocol, flow-key fields, bytes, frame size and the VLAN's last tenant.
WITH m AS (SELECT DISTINCT msg_id, arrival_ts, value FROM telemetry_messages WHERE topic = 'sflow'),
env AS (
    SELECT msg_id, arrival_ts,
        CASE WHEN json_extract(value, '$.UDPFlowDetail') IS NOT NULL AND json_type(value, '$.UDPFlowDetail') <> 'NULL' THEN 17
             WHEN json_extract(value, '$.TCPFlowDetail') IS NOT NULL AND json_type(value, '$.TCPFlowDetail') <> 'NULL' THEN 6
             WHEN json_extract(value, '$.ICMPFlowDetail') IS NOT NULL AND json_type(value, '$.ICMPFlowDetail') <> 'NULL' THEN 1 END AS protocol,
        coalesce(nullif(json_extract(value, '$.UDPFlowDetail'), 'null'::JSON),
                 nullif(json_extract(value, '$.TCPFlowDetail'), 'null'::JSON),
                 nullif(json_extract(value, '$.ICMPFlowDetail'), 'null'::JSON)) AS elems
    FROM m WHERE json_valid(value) AND json_type(value) = 'OBJECT'
),
e AS (
    SELECT msg_id, arrival_ts, protocol, unnest(from_json(elems, '["json"]')) AS el,
        generate_subscripts(from_json(elems, '["json"]'), 1) - 1 AS position
    FROM env WHERE elems IS NOT NULL AND json_type(elems) = 'ARRAY'
),
f AS (
    SELECT msg_id, position, arrival_ts, json_extract_string(el, '$.AgentID') AS agent, protocol,
        string_split(json_extract_string(el, '$.FlowKey'), ',') AS k,
        TRY_CAST(trim(json_extract_string(el, '$.Bytes')) AS DOUBLE) AS bytes,
        coalesce(TRY_CAST(trim(json_extract_string(el, '$.FrameSize')) AS DOUBLE), 0.0) AS frame_size
    FROM e
),
cfg AS (SELECT file, line_no, trim(regexp_replace(line, '\r$', '')) AS l FROM config_files),
tags AS (
    SELECT TRY_CAST(trim(string_split(l, ',')[1]) AS INTEGER) AS vlanid, trim(string_split(l, ',')[3]) AS tenantname,
        line_no FROM cfg WHERE file = 'tenant_tags.csv' AND l <> ''
),
last_tag AS (SELECT vlanid, arg_max(tenantname, line_no) AS tenantname FROM tags WHERE vlanid IS NOT NULL GROUP BY vlanid)
SELECT f.msg_id, f.position::INTEGER AS position, f.arrival_ts, f.agent, f.protocol,
    TRY_CAST(trim(f.k[1]) AS INTEGER) AS vlan, f.k[2] AS src_ip, f.k[3] AS dest_ip,
    TRY_CAST(trim(f.k[5]) AS INTEGER) AS port, f.bytes, f.frame_size, coalesce(t.tenantname, 'OpenFlow') AS tenantname
FROM f LEFT JOIN last_tag t ON TRY_CAST(trim(f.k[1]) AS INTEGER) = t.vlanid
