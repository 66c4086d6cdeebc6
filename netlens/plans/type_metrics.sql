-- Each metric name seen with its registry type (exact before regex) and its point count.
WITH m AS (SELECT DISTINCT msg_id, value FROM telemetry_messages WHERE topic = 'snap'),
e AS (
    SELECT unnest(from_json(value, '["json"]')) AS p FROM m WHERE json_valid(value) AND json_type(value) = 'ARRAY'
),
names AS (
    SELECT json_extract_string(p, '$.namespace') AS namespace, count(*) AS points FROM e
    WHERE json_type(p) = 'OBJECT' AND json_extract_string(p, '$.namespace') IS NOT NULL GROUP BY 1
),
cfg AS (SELECT file, line_no, trim(regexp_replace(line, '\r$', '')) AS l FROM config_files),
reg AS (
    SELECT line_no, trim(regexp_extract(l, '^(.*),\s*([^,]*?)\s*,\s*([^,]*?)\s*$', 1)) AS pattern,
        lower(regexp_extract(l, '^(.*),\s*([^,]*?)\s*,\s*([^,]*?)\s*$', 2)) AS match,
        lower(regexp_extract(l, '^(.*),\s*([^,]*?)\s*,\s*([^,]*?)\s*$', 3)) AS type
    FROM cfg WHERE file = 'metric_registry.csv' AND l <> ''
      AND line_no > (SELECT min(line_no) FROM cfg WHERE file = 'metric_registry.csv' AND l <> '')
),
exact AS (SELECT pattern AS namespace, arg_min(type, line_no) AS type FROM reg WHERE match = 'exact' GROUP BY 1),
rx AS (
    SELECT n.namespace, arg_min(r.type, r.line_no) AS type FROM names n JOIN reg r
      ON r.match = 'regex' AND regexp_full_match(n.namespace, r.pattern) GROUP BY 1
)
SELECT n.namespace, coalesce(x.type, r.type) AS value_type,
    CASE WHEN x.type IS NOT NULL THEN 'exact' WHEN r.type IS NOT NULL THEN 'regex' END AS rule, n.points
FROM names n LEFT JOIN exact x ON n.namespace = x.namespace LEFT JOIN rx r ON n.namespace = r.namespace
