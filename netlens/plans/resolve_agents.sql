-- Every sampling agent address with the name of its box, or the address itself.
WITH rates AS (SELECT DISTINCT msg_id, value FROM telemetry_messages WHERE topic = 'flow-rates'),
sf AS (SELECT DISTINCT msg_id, value FROM telemetry_messages WHERE topic = 'sflow'),
env AS (
    SELECT coalesce(json_extract(value, '$.UDPFlowDetail'), json_extract(value, '$.TCPFlowDetail'),
                    json_extract(value, '$.ICMPFlowDetail')) AS elems
    FROM sf WHERE json_valid(value)
),
agents AS (
    SELECT json_extract_string(value, '$.agent') AS agent FROM rates
    WHERE json_valid(value) AND TRY_CAST(json_extract_string(value, '$.time') AS BIGINT) IS NOT NULL
    UNION
    SELECT json_extract_string(el, '$.AgentID') FROM (SELECT unnest(from_json(elems, '["json"]')) AS el FROM env
                                                     WHERE elems IS NOT NULL)
),
names AS (SELECT data_ip, arg_min(boxname, boxid) AS boxname FROM boxes WHERE data_ip IS NOT NULL GROUP BY data_ip)
SELECT a.agent, coalesce(n.boxname, a.agent) AS agent_name, n.boxname IS NOT NULL AS known
FROM agents a LEFT JOIN names n ON a.agent = n.data_ip WHERE a.agent IS NOT NULL
