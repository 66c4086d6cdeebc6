-- Byte and frame rates paired by agent and flow key per ten-second tick.
WITH m AS (SELECT DISTINCT msg_id, value FROM telemetry_messages WHERE topic = 'flow-rates'),
r AS (
    SELECT json_extract_string(value, '$.agent') AS agent,
        TRY_CAST(json_extract_string(value, '$.vlan') AS INTEGER) AS vlan,
        json_extract_string(value, '$.ipsource') AS ipsource,
        json_extract_string(value, '$.ipdestination') AS ipdestination,
        TRY_CAST(json_extract_string(value, '$.ipprotocol') AS INTEGER) AS ipprotocol,
        coalesce(TRY_CAST(json_extract_string(value, '$.tcpdestinationport') AS INTEGER),
                 TRY_CAST(json_extract_string(value, '$.udpdestinationport') AS INTEGER)) AS dport,
        TRY_CAST(json_extract_string(value, '$.time') AS BIGINT) AS t,
        TRY_CAST(json_extract_string(value, '$.bytes') AS DOUBLE) AS bytes,
        TRY_CAST(json_extract_string(value, '$.frames') AS DOUBLE) AS frames
    FROM m WHERE json_valid(value)
),
g AS (
    SELECT make_timestamp((t - (((t % 10000) + 10000) % 10000)) * 1000) AS tick_start, agent, vlan, ipsource,
        ipdestination, ipprotocol, dport, sum(bytes) AS bytes, sum(frames) AS frames
    FROM r WHERE t IS NOT NULL GROUP BY ALL
)
SELECT *, CASE WHEN frames <> 0 THEN bytes / frames END AS frame_size FROM g
