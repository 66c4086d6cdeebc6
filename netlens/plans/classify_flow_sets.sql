-- The four overlapping flow sets exactly as set operations over the flows:
-- attack is the inner OR-join with the blacklist, the others are EXCEPTs.
WITH flows AS ({{data_plane_flow_summary}}),
listed AS (
    SELECT DISTINCT trim(regexp_replace(line, '\r$', '')) AS ip
    FROM config_files WHERE file = 'blacklist.csv' AND trim(regexp_replace(line, '\r$', '')) <> ''
),
base AS (
    SELECT window_start, measurementboxname, src_host, dest_host, src_host_port, dest_host_port,
        src_vm_ip, dest_vm_ip, src_vm_port, dest_vm_port, vlan, subnet, protocol,
        tenantname, vmid, appclassname, appname, packets
    FROM flows
),
attack AS (SELECT b.* FROM base b JOIN listed l ON b.src_vm_ip = l.ip OR b.dest_vm_ip = l.ip),
identified AS (
    SELECT * FROM base WHERE tenantname IS NOT NULL AND appname IS NOT NULL EXCEPT SELECT * FROM attack
),
known AS (SELECT * FROM base WHERE tenantname IS NOT NULL EXCEPT SELECT * FROM identified),
unknown AS (SELECT * FROM base WHERE tenantname IS NULL AND appname IS NULL EXCEPT SELECT * FROM known)
SELECT 'attack' AS class, * FROM attack
UNION ALL SELECT 'identified' AS class, * FROM identified
UNION ALL SELECT 'known' AS class, * FROM known
UNION ALL SELECT 'unknown' AS class, * FROM unknown
