-- Distinct rows of the latest poll of each box and observation kind.
SELECT DISTINCT d.*
FROM device_polls d
JOIN (SELECT box, kind, max(poll_ts) AS m FROM device_polls GROUP BY box, kind) l
  ON d.box = l.box AND d.kind = l.kind AND d.poll_ts = l.m
