-- Typed time-series points of the metric messages, exact epoch nanoseconds, registry types.
WITH m AS (SELECT DISTINCT msg_id, value FROM telemetry_messages WHERE topic = 'snap'),
e AS (
    SELECT msg_id, unnest(from_json(value, '["json"]')) AS p,
        generate_subscripts(from_json(value, '["json"]'), 1) - 1 AS position
    FROM m WHERE json_valid(value) AND json_type(value) = 'ARRAY'
),
f AS (
    SELECT msg_id, position,
        json_extract_string(p, '$.namespace') AS namespace,
        json_extract_string(p, '$.data') AS data,
        json_extract_string(p, '$.unit') AS unit,
        CASE WHEN json_type(p, '$.tags') = 'OBJECT' THEN json_extract(p, '$.tags') END AS tags_json,
        json_extract_string(p, '$.timestamp') AS ts
    FROM e WHERE json_type(p) = 'OBJECT'
),
t AS (
    SELECT *, regexp_extract(ts, '^(\d{4}-\d{2}-\d{2})[Tt ](\d{2}:\d{2}:\d{2})(?:\.(\d{1,9}))?([Zz]|[+-]\d{2}:\d{2})$',
                             ['d', 't', 'frac', 'zone']) AS parts
    FROM f
    WHERE namespace IS NOT NULL AND data IS NOT NULL AND unit IS NOT NULL AND tags_json IS NOT NULL AND ts IS NOT NULL
),
timed AS (
    SELECT *,
        (epoch(try_strptime(parts.d || ' ' || parts.t, '%Y-%m-%d %H:%M:%S'))::BIGINT
         - CASE WHEN upper(parts.zone) = 'Z' THEN 0
                ELSE (CASE WHEN starts_with(parts.zone, '-') THEN -1 ELSE 1 END)
                     * (TRY_CAST(substr(parts.zone, 2, 2) AS BIGINT) * 3600 + TRY_CAST(substr(parts.zone, 5, 2) AS BIGINT) * 60)
           END) * 1000000000 + TRY_CAST(rpad(parts.frac, 9, '0') AS BIGINT) AS time_ns
    FROM t WHERE parts.d <> ''
),
cfg AS (SELECT file, line_no, trim(regexp_replace(line, '\r$', '')) AS l FROM config_files),
reg AS (
    SELECT line_no, trim(regexp_extract(l, '^(.*),\s*([^,]*?)\s*,\s*([^,]*?)\s*$', 1)) AS pattern,
        lower(regexp_extract(l, '^(.*),\s*([^,]*?)\s*,\s*([^,]*?)\s*$', 2)) AS match,
        lower(regexp_extract(l, '^(.*),\s*([^,]*?)\s*,\s*([^,]*?)\s*$', 3)) AS type
    FROM cfg WHERE file = 'metric_registry.csv' AND l <> ''
      AND line_no > (SELECT min(line_no) FROM cfg WHERE file = 'metric_registry.csv' AND l <> '')
),
names AS (SELECT DISTINCT namespace FROM timed),
exact AS (SELECT pattern AS namespace, arg_min(type, line_no) AS type FROM reg WHERE match = 'exact' GROUP BY 1),
rx AS (
    SELECT n.namespace, arg_min(r.type, r.line_no) AS type FROM names n JOIN reg r
      ON r.match = 'regex' AND regexp_full_match(n.namespace, r.pattern) GROUP BY 1
),
typed AS (
    SELECT x.*, coalesce(ex.type, rx.type) AS value_type
    FROM timed x LEFT JOIN exact ex ON x.namespace = ex.namespace LEFT JOIN rx ON x.namespace = rx.namespace
    WHERE x.time_ns IS NOT NULL
),
valued AS (
    SELECT *,
        CASE WHEN value_type = 'long' AND regexp_full_match(trim(data), '[+-]?[0-9]+') THEN TRY_CAST(trim(data) AS BIGINT) END AS vl,
        CASE WHEN value_type = 'double' THEN TRY_CAST(trim(data) AS DOUBLE) END AS vd,
        CASE WHEN value_type = 'string' THEN data END AS vs
    FROM typed WHERE value_type IS NOT NULL
),
tagged AS (
    SELECT *, map_from_entries(list_transform(json_keys(tags_json),
                  lambda k: {'k': k, 'v': json_extract_string(tags_json, '$."' || k || '"')})) AS base_tags
    FROM valued
    WHERE (value_type = 'long' AND vl IS NOT NULL) OR (value_type = 'double' AND vd IS NOT NULL) OR value_type = 'string'
)
SELECT msg_id, position::INTEGER AS position, namespace,
    CASE WHEN unit <> '' THEN map_concat(map_from_entries(list_filter(map_entries(base_tags), lambda x: x.key <> 'unit')),
                                         MAP {'unit': unit})
         ELSE base_tags END AS tags,
    time_ns, value_type, vl AS value_long, vd AS value_double, vs AS value_string
FROM tagged
