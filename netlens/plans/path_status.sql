-- Up/Down path states of reachability probes.
SELECT poll_ts, box AS source, subject AS destination,
    CASE WHEN output IS NULL THEN NULL WHEN contains(output, 'Host seems down') THEN 'Down' ELSE 'Up' END AS status,
    CASE WHEN output IS NOT NULL AND contains(output, 'Host seems down') THEN 5000.0 END::DOUBLE AS latency
FROM device_polls WHERE kind = 'path'
