-- Traffic per second over all agents in bits per second, also inbound and outbound.
WITH m AS (SELECT DISTINCT msg_id, value FROM telemetry_messages WHERE topic = 'flow-rates'),
r AS (
    SELECT TRY_CAST(json_extract_string(value, '$.time') AS BIGINT) AS t,
        TRY_CAST(json_extract_string(value, '$.bytes') AS DOUBLE) AS bytes,
        json_extract_string(value, '$.direction') AS direction
    FROM m WHERE json_valid(value)
)
SELECT make_timestamp((t - (((t % 1000) + 1000) % 1000)) * 1000) AS tick,
    8 * sum(coalesce(bytes, 0)) AS bps,
    8 * sum(CASE WHEN direction = 'in' THEN coalesce(bytes, 0) ELSE 0 END) AS bps_in,
    8 * sum(CASE WHEN direction = 'out' THEN coalesce(bytes, 0) ELSE 0 END) AS bps_out
FROM r WHERE t IS NOT NULL GROUP BY 1
