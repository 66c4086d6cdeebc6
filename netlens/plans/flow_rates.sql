-- Per-minute byte rates per agent and flow key of the flow-rate records.
WITH m AS (SELECT DISTINCT msg_id, value FROM telemetry_messages WHERE topic = 'flow-rates'),
r AS (
    SELECT json_extract_string(value, '$.agent') AS agent,
        TRY_CAST(json_extract_string(value, '$.vlan') AS INTEGER) AS vlan,
        json_extract_string(value, '$.ipdestination') AS ipdestination,
        json_extract_string(value, '$.ipsource') AS ipsource,
        TRY_CAST(json_extract_string(value, '$.ipprotocol') AS INTEGER) AS ipprotocol,
        coalesce(TRY_CAST(json_extract_string(value, '$.tcpdestinationport') AS INTEGER),
                 TRY_CAST(json_extract_string(value, '$.udpdestinationport') AS INTEGER)) AS dport,
        TRY_CAST(json_extract_string(value, '$.time') AS BIGINT) AS t,
        TRY_CAST(json_extract_string(value, '$.bytes') AS DOUBLE) AS bytes
    FROM m WHERE json_valid(value)
)
SELECT make_timestamp((t - (((t % 60000) + 60000) % 60000)) * 1000) AS window_start, agent, vlan, ipdestination,
    ipsource, ipprotocol, dport, coalesce(sum(bytes), 0) / 60.0 AS rate
FROM r WHERE t IS NOT NULL GROUP BY ALL
