-- Tenant-to-VLAN triples from VM listings and whether the tenant tags hold them.
WITH cfg AS (SELECT file, trim(regexp_replace(line, '\r$', '')) AS l FROM config_files),
tags AS (
    SELECT DISTINCT TRY_CAST(trim(string_split(l, ',')[1]) AS INTEGER) AS vlanid, trim(string_split(l, ',')[3]) AS tenantname
    FROM cfg WHERE file = 'tenant_tags.csv' AND l <> ''
),
t AS (
    SELECT TRY_CAST(trim(vlanid) AS INTEGER) AS vlanid, ostenantid AS tenantid, tenantname, count(DISTINCT uuid) AS vms
    FROM instances WHERE TRY_CAST(trim(vlanid) AS INTEGER) IS NOT NULL GROUP BY ALL
)
SELECT t.vlanid, t.tenantid, t.tenantname,
    EXISTS (SELECT 1 FROM tags g WHERE g.vlanid = t.vlanid AND g.tenantname = t.tenantname) AS in_tags, t.vms
FROM t
