-- Status of each expected bridge of each box per poll with a service row.
WITH cfg AS (SELECT file, trim(regexp_replace(line, '\r$', '')) AS l FROM config_files),
exp AS (
    SELECT DISTINCT json_extract_string(l, '$.type') AS type, json_extract_string(l, '$.bridge') AS bridge,
        TRY_CAST(json_extract_string(l, '$.topologyorder') AS INTEGER) AS topologyorder
    FROM cfg WHERE file = 'expected_bridges.jsonl' AND json_valid(l) AND json_type(l) = 'OBJECT'
),
svc AS (
    SELECT box, poll_ts, bool_or(ok = false) AS stopped, min(count) AS agents
    FROM device_polls WHERE kind = 'service' GROUP BY box, poll_ts
),
seen AS (SELECT DISTINCT box, poll_ts, subject AS bridge FROM device_polls WHERE kind = 'bridge')
SELECT s.box AS boxname, s.poll_ts, e.bridge, e.topologyorder,
    CASE WHEN b.management_ip_status IS NULL OR b.management_ip_status <> 'GREEN' THEN 'RED'
         WHEN coalesce(s.stopped, false) THEN 'ORANGE'
         WHEN s.agents <= 2 THEN 'DARKGRAY'
         WHEN x.bridge IS NOT NULL THEN 'GREEN'
         ELSE 'RED' END AS status
FROM svc s JOIN boxes b ON s.box = b.boxname
JOIN exp e ON e.type = b.boxtype
LEFT JOIN seen x ON x.box = s.box AND x.poll_ts = s.poll_ts AND x.bridge = e.bridge
