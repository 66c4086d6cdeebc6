-- Owned control packets with the rules of their host ports whose tenant matches.
WITH cfg AS (SELECT file, trim(regexp_replace(line, '\r$', '')) AS l FROM config_files),
rules AS (
    SELECT DISTINCT TRY_CAST(trim(string_split(l, ',')[1]) AS INTEGER) AS protocolid,
        TRY_CAST(trim(string_split(l, ',')[2]) AS INTEGER) AS tagids,
        TRY_CAST(trim(string_split(l, ',')[3]) AS INTEGER) AS appport, trim(string_split(l, ',')[4]) AS tenantids
    FROM cfg WHERE file = 'app_rules.csv' AND l <> ''
),
o AS ({{tag_control_owner}})
SELECT o.*, r.tagids
FROM o LEFT JOIN rules r ON o.protocol = r.protocolid
    AND (o.src_host_port = r.appport OR o.dest_host_port = r.appport)
    AND o.tenantname IS NOT NULL AND (r.tenantids = o.tenantname OR r.tenantids = 'all')
