-- Worst controller status per poll.
WITH cfg AS (SELECT file, trim(regexp_replace(line, '\r$', '')) AS l FROM config_files),
c AS (
    SELECT DISTINCT json_extract_string(l, '$.controllerIP') AS controllerIP,
        json_extract_string(l, '$.controllerName') AS controllerName,
        json_extract_string(l, '$.controllerType') AS controllerType
    FROM cfg WHERE file = 'controllers.jsonl' AND json_valid(l)
),
s AS (
    SELECT c.*, d.poll_ts,
        CASE WHEN d.output IS NULL OR NOT contains(d.output, 'bytes from') THEN 3
             WHEN (c.controllerType = 'cloud' AND coalesce(regexp_matches(d.subject, '\bhorizon\b'), false))
               OR (c.controllerType <> 'cloud' AND coalesce(d.count = 200, false)) THEN 1
             ELSE 2 END AS r
    FROM device_polls d JOIN c ON d.box = c.controllerIP WHERE d.kind = 'controller'
)
SELECT controllerIP, controllerName, controllerType, poll_ts,
    CASE max(r) WHEN 3 THEN 'RED' WHEN 2 THEN 'ORANGE' ELSE 'GREEN' END AS status
FROM s GROUP BY controllerIP, controllerName, controllerType, poll_ts
