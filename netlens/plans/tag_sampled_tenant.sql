-- Each sampled-flow VLAN with the tenant of its last tag line (OpenFlow by default) and its element count.
WITH m AS (SELECT DISTINCT msg_id, value FROM telemetry_messages WHERE topic = 'sflow'),
env AS (
    SELECT coalesce(json_extract(value, '$.UDPFlowDetail'), json_extract(value, '$.TCPFlowDetail'),
                    json_extract(value, '$.ICMPFlowDetail')) AS elems
    FROM m WHERE json_valid(value)
),
e AS (SELECT unnest(from_json(elems, '["json"]')) AS el FROM env WHERE elems IS NOT NULL),
v AS (
    SELECT TRY_CAST(trim(string_split(json_extract_string(el, '$.FlowKey'), ',')[1]) AS INTEGER) AS vlan FROM e
),
cfg AS (SELECT file, line_no, trim(regexp_replace(line, '\r$', '')) AS l FROM config_files),
tags AS (
    SELECT TRY_CAST(trim(string_split(l, ',')[1]) AS INTEGER) AS vlanid, trim(string_split(l, ',')[3]) AS tenantname,
        line_no
    FROM cfg WHERE file = 'tenant_tags.csv' AND l <> ''
),
last_tag AS (SELECT vlanid, arg_max(tenantname, line_no) AS tenantname FROM tags WHERE vlanid IS NOT NULL GROUP BY vlanid)
SELECT v.vlan, coalesce(t.tenantname, 'OpenFlow') AS tenantname, count(*) AS flows
FROM v LEFT JOIN last_tag t ON v.vlan = t.vlanid WHERE v.vlan IS NOT NULL GROUP BY v.vlan, t.tenantname
