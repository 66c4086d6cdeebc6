-- Every packet with the subnet, tenant id and name of its VLAN (one copy per matching tag line).
WITH cfg AS (SELECT file, trim(regexp_replace(line, '\r$', '')) AS l FROM config_files),
tenants AS (
    SELECT DISTINCT
        TRY_CAST(trim(string_split(l, ',')[1]) AS INTEGER) AS vlanid,
        trim(string_split(l, ',')[2]) AS tenantid,
        trim(string_split(l, ',')[3]) AS tenantname,
        trim(string_split(l, ',')[4]) AS subnet
    FROM cfg WHERE file = 'tenant_tags.csv' AND l <> ''
)
SELECT p.*, t.subnet, t.tenantid, t.tenantname
FROM data_packets p LEFT JOIN (SELECT * FROM tenants WHERE vlanid IS NOT NULL) t ON p.vlan = t.vlanid
