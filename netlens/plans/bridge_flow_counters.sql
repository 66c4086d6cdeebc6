-- Counters and VLAN handling of brvlan and br-int rule lines, fields found by name.
SELECT poll_ts, box, subject AS bridge,
    TRY_CAST(nullif(regexp_extract(output, '(?:^|[\s,=])n_packets=([^,\s]*)', 1), '') AS BIGINT) AS n_packets,
    TRY_CAST(nullif(regexp_extract(output, '(?:^|[\s,=])n_bytes=([^,\s]*)', 1), '') AS BIGINT) AS n_bytes,
    TRY_CAST(nullif(regexp_extract(output, '(?:^|[\s,=])priority=([^,\s]*)', 1), '') AS INTEGER) AS priority,
    TRY_CAST(nullif(regexp_extract(output, '(?:^|[\s,=])in_port=([^,\s]*)', 1), '') AS INTEGER) AS in_port,
    TRY_CAST(nullif(regexp_extract(output, '(?:^|[\s,=])dl_vlan=([^,\s]*)', 1), '') AS INTEGER) AS dl_vlan,
    TRY_CAST(nullif(regexp_extract(output, '(?:^|[\s,=])mod_vlan_vid:([^,\s]*)', 1), '') AS INTEGER) AS mod_vlan,
    CASE WHEN contains(output, 'actions=') THEN trim(regexp_extract(output, 'actions=(.*)$', 1)) END AS actions
FROM device_polls WHERE kind = 'bridge_dump' AND subject IN ('brvlan', 'br-int')
