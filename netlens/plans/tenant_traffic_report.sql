-- Per hour, tenant and application: packets, bytes, flows and bytes touching a listed address.
WITH cfg AS (SELECT file, trim(regexp_replace(line, '\r$', '')) AS l FROM config_files),
tenants AS (
    SELECT DISTINCT TRY_CAST(trim(string_split(l, ',')[1]) AS INTEGER) AS vlanid,
        trim(string_split(l, ',')[2]) AS tenantid, trim(string_split(l, ',')[3]) AS tenantname,
        trim(string_split(l, ',')[4]) AS subnet
    FROM cfg WHERE file = 'tenant_tags.csv' AND l <> ''
),
rules AS (
    SELECT DISTINCT TRY_CAST(trim(string_split(l, ',')[1]) AS INTEGER) AS protocolid,
        TRY_CAST(trim(string_split(l, ',')[2]) AS INTEGER) AS tagids,
        TRY_CAST(trim(string_split(l, ',')[3]) AS INTEGER) AS appport, trim(string_split(l, ',')[4]) AS tenantids
    FROM cfg WHERE file = 'app_rules.csv' AND l <> ''
),
names AS (
    SELECT DISTINCT TRY_CAST(trim(string_split(l, ',')[1]) AS INTEGER) AS tagid,
        TRY_CAST(trim(string_split(l, ',')[2]) AS INTEGER) AS appclassids, trim(string_split(l, ',')[3]) AS appclassname,
        TRY_CAST(trim(string_split(l, ',')[4]) AS INTEGER) AS appids, trim(string_split(l, ',')[5]) AS appname
    FROM cfg WHERE file = 'app_names.csv' AND l <> ''
),
listed AS (SELECT DISTINCT l AS ip FROM cfg WHERE file = 'blacklist.csv' AND l <> ''),
vms AS (
    SELECT DISTINCT data_address AS dataip, trim(name) AS vmid
    FROM instances WHERE poll_ts = (SELECT max(poll_ts) FROM instances) AND data_address IS NOT NULL
),
tagged AS (
    SELECT make_timestamp(p.collectiontime - (((p.collectiontime % 3600000000) + 3600000000) % 3600000000)) AS hour,
        t.tenantname, n.appname, p.databytes, p.measurementboxname, p.src_vm_ip, p.dest_vm_ip, p.src_vm_port,
        p.dest_vm_port, p.protocol,
        (p.src_vm_ip IN (SELECT ip FROM listed) OR p.dest_vm_ip IN (SELECT ip FROM listed)) AS is_listed
    FROM data_packets p
    LEFT JOIN (SELECT * FROM tenants WHERE vlanid IS NOT NULL) t ON p.vlan = t.vlanid
    LEFT JOIN vms v ON p.src_vm_ip = v.dataip
    LEFT JOIN rules r ON p.protocol = r.protocolid AND (p.src_vm_port = r.appport OR p.dest_vm_port = r.appport)
    LEFT JOIN names n ON r.tagids = n.tagid
)
SELECT hour, tenantname, appname, count(*) AS packets, sum(databytes)::BIGINT AS bytes,
    count(DISTINCT (measurementboxname, src_vm_ip, dest_vm_ip, src_vm_port, dest_vm_port, protocol)) AS flows,
    coalesce(sum(databytes) FILTER (WHERE is_listed), 0)::BIGINT AS listed_bytes
FROM tagged GROUP BY hour, tenantname, appname
