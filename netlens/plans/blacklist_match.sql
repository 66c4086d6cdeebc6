-- Flows with a listed source or destination VM address, once per flow.
WITH flows AS ({{data_plane_flow_summary}}),
listed AS (
    SELECT DISTINCT trim(regexp_replace(line, '\r$', '')) AS ip
    FROM config_files WHERE file = 'blacklist.csv' AND trim(regexp_replace(line, '\r$', '')) <> ''
),
flagged AS (
    SELECT f.*,
        f.src_vm_ip IN (SELECT ip FROM listed) AS src_listed,
        f.dest_vm_ip IN (SELECT ip FROM listed) AS dest_listed
    FROM flows f
)
SELECT window_start, measurementboxname, src_host, dest_host, src_host_port, dest_host_port,
    src_vm_ip, dest_vm_ip, src_vm_port, dest_vm_port, vlan, subnet, protocol,
    tenantname, vmid, appclassname, appname, packets, totaldatabytes, src_listed, dest_listed
FROM flagged WHERE src_listed OR dest_listed
