-- Per minute, the twenty largest flows by bits per second (largest reading over agents).
WITH m AS (SELECT DISTINCT msg_id, value FROM telemetry_messages WHERE topic = 'flow-rates'),
r AS (
    SELECT json_extract_string(value, '$.agent') AS agent,
        json_extract_string(value, '$.ipsource') AS ipsource,
        json_extract_string(value, '$.ipdestination') AS ipdestination,
        json_extract_string(value, '$.stack') AS stack,
        TRY_CAST(json_extract_string(value, '$.time') AS BIGINT) AS t,
        TRY_CAST(json_extract_string(value, '$.bytes') AS DOUBLE) AS bytes
    FROM m WHERE json_valid(value)
),
per_agent AS (
    SELECT make_timestamp((t - (((t % 60000) + 60000) % 60000)) * 1000) AS window_start, agent, ipsource,
        ipdestination, stack, coalesce(sum(bytes), 0) / 60.0 AS rate
    FROM r WHERE t IS NOT NULL GROUP BY ALL
),
per_key AS (
    SELECT window_start, ipsource, ipdestination, stack, max(rate) AS value
    FROM per_agent GROUP BY ALL HAVING max(rate) >= 0.01
),
ranked AS (
    SELECT window_start, ipsource, ipdestination, stack, 8 * value AS bps,
        row_number() OVER (PARTITION BY window_start ORDER BY 8 * value DESC, ipsource ASC NULLS FIRST,
                           ipdestination ASC NULLS FIRST, stack ASC NULLS FIRST) AS rank
    FROM per_key
)
SELECT window_start, rank::INTEGER AS rank, ipsource, ipdestination, stack, bps FROM ranked WHERE rank <= 20
