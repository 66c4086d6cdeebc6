-- VLANs each bridge of a management-GREEN box carries per poll (100 to 140).
WITH d AS (
    SELECT poll_ts, box, subject AS bridge, output,
        coalesce(CASE WHEN contains(output, 'actions=') THEN trim(regexp_extract(output, 'actions=(.*)$', 1)) END, '') AS acts,
        TRY_CAST(nullif(regexp_extract(output, '(?:^|[\s,=])mod_vlan_vid:([^,\s]*)', 1), '') AS INTEGER) AS modv,
        TRY_CAST(nullif(regexp_extract(output, '(?:^|[\s,=])dl_vlan=([^,\s]*)', 1), '') AS INTEGER) AS dlv
    FROM device_polls
    WHERE kind = 'bridge_dump' AND box IN (SELECT boxname FROM boxes WHERE management_ip_status = 'GREEN')
),
q AS (
    SELECT poll_ts, box, bridge, CASE WHEN bridge = 'brvlan' AND modv IS NOT NULL THEN modv ELSE dlv END AS vlan
    FROM d
    WHERE contains(output, 'dl_vlan=')
      AND NOT (starts_with(acts, 'drop') OR starts_with(acts, 'strip') OR starts_with(acts, 'mod_dl_src'))
)
SELECT DISTINCT poll_ts, box, bridge, vlan FROM q WHERE vlan BETWEEN 100 AND 140
