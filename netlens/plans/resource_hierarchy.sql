-- The resource tree as one row per node: backbone, network, REN, site, host, VM.
WITH cfg AS (SELECT file, trim(regexp_replace(line, '\r$', '')) AS l FROM config_files),
j AS (SELECT file, l FROM cfg WHERE json_valid(l)),
l1 AS (SELECT DISTINCT json_extract_string(l, '$.mainID') AS id, json_extract_string(l, '$.name') AS label FROM j
       WHERE file = 'backbones.jsonl' AND json_extract_string(l, '$.mainID') IS NOT NULL),
n2 AS (SELECT DISTINCT json_extract_string(l, '$.intID') AS id, json_extract_string(l, '$.mainID') AS pid,
       json_extract_string(l, '$.name') AS label FROM j WHERE file = 'int_networks.jsonl'),
n3 AS (SELECT DISTINCT json_extract_string(l, '$.RENID') AS id, json_extract_string(l, '$.intID') AS pid,
       json_extract_string(l, '$.name') AS label FROM j WHERE file = 'rens.jsonl'),
n4 AS (SELECT DISTINCT json_extract_string(l, '$.siteID') AS id, json_extract_string(l, '$.RENID') AS pid,
       json_extract_string(l, '$.name') AS label FROM j WHERE file = 'sites.jsonl'),
p1 AS (SELECT id AS path, NULL::VARCHAR AS parent_path, 1 AS level, label, NULL::VARCHAR AS state, id FROM l1),
p2 AS (SELECT p.path || '/' || n.id AS path, p.path AS parent_path, 2 AS level, n.label, NULL::VARCHAR AS state, n.id
       FROM n2 n JOIN p1 p ON n.pid = p.id),
p3 AS (SELECT p.path || '/' || n.id AS path, p.path AS parent_path, 3 AS level, n.label, NULL::VARCHAR AS state, n.id FROM n3 n JOIN p2 p ON n.pid = p.id),
p4 AS (SELECT p.path || '/' || n.id AS path, p.path AS parent_path, 4 AS level, n.label, NULL::VARCHAR AS state, n.id FROM n4 n JOIN p3 p ON n.pid = p.id),
h AS (SELECT DISTINCT boxname AS id, site AS pid, boxname AS label,
          CASE data_ip_status WHEN 'GREEN' THEN 'ok' WHEN 'ORANGE' THEN 'degraded' ELSE 'down' END AS state
      FROM boxes WHERE type = 'B**'),
p5 AS (SELECT p.path || '/' || h.id AS path, p.path AS parent_path, 5 AS level, h.label, h.state, h.id FROM h JOIN p4 p ON h.pid = p.id),
v AS (SELECT trim(name) AS id, host AS pid, trim(name) AS label,
          CASE WHEN bool_or(state = 'ACTIVE') THEN 'ok' ELSE 'down' END AS state
      FROM instances WHERE poll_ts = (SELECT max(poll_ts) FROM instances) GROUP BY trim(name), host),
p6 AS (SELECT p.path || '/' || v.id AS path, p.path AS parent_path, 6 AS level, v.label, v.state, v.id FROM v JOIN p5 p ON v.pid = p.id)
SELECT path, parent_path, level, label, state FROM p1
UNION ALL SELECT * EXCLUDE (id) FROM p2 UNION ALL SELECT * EXCLUDE (id) FROM p3
UNION ALL SELECT * EXCLUDE (id) FROM p4 UNION ALL SELECT * EXCLUDE (id) FROM p5
UNION ALL SELECT * EXCLUDE (id) FROM p6
