-- The tenant-slice tree: networks and sites down to hosts, then VLAN slices and their VMs.
WITH n AS ({{resource_hierarchy}}),
up AS (SELECT * FROM n WHERE level <= 5),
hosts AS (SELECT path, split_part(path, '/', 5) AS host FROM n WHERE level = 5),
vms AS (
    SELECT trim(name) AS vm, host, TRY_CAST(trim(vlanid) AS INTEGER) AS vlan, bool_or(state = 'ACTIVE') AS active
    FROM instances WHERE poll_ts = (SELECT max(poll_ts) FROM instances) AND TRY_CAST(trim(vlanid) AS INTEGER) IS NOT NULL
    GROUP BY trim(name), host, TRY_CAST(trim(vlanid) AS INTEGER)
),
slices AS (
    SELECT DISTINCT h.path || '/vlan-' || v.vlan AS path, h.path AS parent_path, 6 AS level,
        'vlan-' || v.vlan AS label, NULL::VARCHAR AS state
    FROM vms v JOIN hosts h ON v.host = h.host
),
leaves AS (
    SELECT h.path || '/vlan-' || v.vlan || '/' || v.vm AS path, h.path || '/vlan-' || v.vlan AS parent_path, 7 AS level,
        v.vm AS label, CASE WHEN v.active THEN 'ok' ELSE 'down' END AS state
    FROM vms v JOIN hosts h ON v.host = h.host
)
SELECT * FROM up UNION ALL SELECT * FROM slices UNION ALL SELECT * FROM leaves
