-- Bridges of every box's latest bridge poll, marked when they carry the traced VLAN, and the traced
-- tenant's VMs on that VLAN; the traced pair is the (VLAN, tenant) with the most VMs in the latest listing.
WITH latest AS (SELECT *, TRY_CAST(trim(vlanid) AS INTEGER) AS vlan FROM instances
                WHERE poll_ts = (SELECT max(poll_ts) FROM instances)),
vms AS (SELECT * FROM latest WHERE vlan IS NOT NULL),
pair AS (SELECT vlan, tenantname FROM vms GROUP BY vlan, tenantname
         ORDER BY count(DISTINCT uuid) DESC, vlan, tenantname LIMIT 1),
dumps AS (
    SELECT d.* FROM device_polls d
    JOIN (SELECT box, max(poll_ts) AS m FROM device_polls WHERE kind = 'bridge_dump' GROUP BY box) l
      ON d.box = l.box AND d.poll_ts = l.m
    WHERE d.kind = 'bridge_dump' AND d.box IN (SELECT boxname FROM boxes WHERE management_ip_status = 'GREEN')
),
rules AS (
    SELECT box, subject AS bridge, output,
        coalesce(CASE WHEN contains(output, 'actions=') THEN trim(regexp_extract(output, 'actions=(.*)$', 1)) END, '') AS acts,
        TRY_CAST(nullif(regexp_extract(output, '(?:^|[\s,=])mod_vlan_vid:([^,\s]*)', 1), '') AS INTEGER) AS modv,
        TRY_CAST(nullif(regexp_extract(output, '(?:^|[\s,=])dl_vlan=([^,\s]*)', 1), '') AS INTEGER) AS dlv
    FROM dumps
),
carried AS (
    SELECT DISTINCT box, bridge FROM rules
    WHERE contains(output, 'dl_vlan=')
      AND NOT (starts_with(acts, 'drop') OR starts_with(acts, 'strip') OR starts_with(acts, 'mod_dl_src'))
      AND (CASE WHEN bridge = 'brvlan' AND modv IS NOT NULL THEN modv ELSE dlv END) = (SELECT vlan FROM pair)
),
current AS (
    SELECT DISTINCT d.box, d.subject AS bridge FROM device_polls d
    JOIN (SELECT box, max(poll_ts) AS m FROM device_polls WHERE kind = 'bridge' GROUP BY box) l
      ON d.box = l.box AND d.poll_ts = l.m
    WHERE d.kind = 'bridge'
)
SELECT 'bridge' AS node_type, c.box, c.bridge, NULL::VARCHAR AS name,
    EXISTS (SELECT 1 FROM carried x WHERE x.box = c.box AND x.bridge = c.bridge) AS carries
FROM current c
UNION ALL
SELECT DISTINCT 'vm', v.host, NULL::VARCHAR, trim(v.name),
    EXISTS (SELECT 1 FROM carried x WHERE x.box = v.host)
FROM vms v JOIN pair p ON v.vlan = p.vlan AND v.tenantname = p.tenantname
