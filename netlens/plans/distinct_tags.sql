-- Tenant, blacklist and owner tag lines, de-duplicated whole-row, with copy counts.
WITH cfg AS (SELECT file, trim(regexp_replace(line, '\r$', '')) AS l FROM config_files),
lines AS (
    SELECT file AS source, array_to_string(list_transform(string_split(l, ','), lambda x: trim(x)), ',') AS line
    FROM cfg WHERE file IN ('tenant_tags.csv', 'blacklist.csv') AND l <> ''
    UNION ALL
    SELECT 'owner', concat_ws(',', control_address, ostenantid, tenantname, trim(name))
    FROM instances WHERE poll_ts = (SELECT max(poll_ts) FROM instances)
)
SELECT source, line, count(*) AS copies FROM lines GROUP BY source, line
