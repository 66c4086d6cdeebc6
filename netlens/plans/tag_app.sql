-- Every packet with each application rule matching its protocol and either VM port.
WITH cfg AS (SELECT file, trim(regexp_replace(line, '\r$', '')) AS l FROM config_files),
rules AS (
    SELECT DISTINCT
        TRY_CAST(trim(string_split(l, ',')[1]) AS INTEGER) AS protocolid,
        TRY_CAST(trim(string_split(l, ',')[2]) AS INTEGER) AS tagids,
        TRY_CAST(trim(string_split(l, ',')[3]) AS INTEGER) AS appport,
        trim(string_split(l, ',')[4]) AS tenantids
    FROM cfg WHERE file = 'app_rules.csv' AND l <> ''
)
SELECT p.*, r.tagids, r.appport
FROM data_packets p
LEFT JOIN rules r ON p.protocol = r.protocolid AND (p.src_vm_port = r.appport OR p.dest_vm_port = r.appport)
