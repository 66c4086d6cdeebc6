-- Agent messages split at the first '/' into database and points, one row per valid point.
WITH m AS (SELECT DISTINCT msg_id, value FROM telemetry_messages WHERE topic = 'agent'),
s AS (
    SELECT msg_id, regexp_extract(value, '^([^/]*)/', 1) AS database,
        substr(value, strpos(value, '/') + 1) AS payload
    FROM m WHERE strpos(value, '/') > 0
),
e AS (
    SELECT msg_id, database, unnest(from_json(payload, '["json"]')) AS p,
        generate_subscripts(from_json(payload, '["json"]'), 1) - 1 AS position
    FROM s WHERE json_valid(payload) AND json_type(payload) = 'ARRAY'
),
f AS (
    SELECT msg_id, position, database, json_extract_string(p, '$.measurement') AS measurement,
        json_extract_string(p, '$.time') AS ts_text,
        CASE WHEN json_type(p, '$.tags') = 'OBJECT' THEN json_extract(p, '$.tags') END AS tags_json,
        CASE WHEN json_type(p, '$.fields') = 'OBJECT' THEN json_extract(p, '$.fields') END AS fields_json,
        regexp_extract(json_extract_string(p, '$.time'),
            '^(\d{4}-\d{2}-\d{2})[Tt ](\d{2}:\d{2}:\d{2})(?:\.(\d{1,9}))?([Zz]|[+-]\d{2}:\d{2})$',
            ['d', 't', 'frac', 'zone']) AS parts
    FROM e WHERE json_type(p) = 'OBJECT'
)
SELECT msg_id, position::INTEGER AS position, database, measurement,
    make_timestamp(
        (epoch(try_strptime(parts.d || ' ' || parts.t, '%Y-%m-%d %H:%M:%S'))::BIGINT
         - CASE WHEN upper(parts.zone) = 'Z' THEN 0
                ELSE (CASE WHEN starts_with(parts.zone, '-') THEN -1 ELSE 1 END)
                     * (TRY_CAST(substr(parts.zone, 2, 2) AS BIGINT) * 3600 + TRY_CAST(substr(parts.zone, 5, 2) AS BIGINT) * 60)
           END) * 1000000 + TRY_CAST(substr(rpad(parts.frac, 9, '0'), 1, 6) AS BIGINT)) AS time,
    CASE WHEN tags_json IS NOT NULL THEN map_from_entries(list_transform(json_keys(tags_json),
        lambda k: {'k': k, 'v': json_extract_string(tags_json, '$."' || k || '"')})) END AS tags,
    CASE WHEN fields_json IS NOT NULL THEN map_from_entries(list_transform(json_keys(fields_json),
        lambda k: {'k': k, 'v': json_extract(fields_json, '$."' || k || '"')::VARCHAR})) END AS fields
FROM f WHERE measurement IS NOT NULL AND parts.d <> ''
