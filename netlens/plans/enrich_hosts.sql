-- Every box with its type, site, NIC roles and the networks of its site.
WITH cfg AS (SELECT file, trim(regexp_replace(line, '\r$', '')) AS l FROM config_files),
sites AS (
    SELECT DISTINCT json_extract_string(l, '$.siteID') AS siteID, json_extract_string(l, '$.RENID') AS ren
    FROM cfg WHERE file = 'sites.jsonl' AND json_valid(l)
),
rens AS (
    SELECT DISTINCT json_extract_string(l, '$.RENID') AS RENID, json_extract_string(l, '$.intID') AS intID
    FROM cfg WHERE file = 'rens.jsonl' AND json_valid(l)
),
nets AS (SELECT s.siteID, r.RENID, r.intID FROM sites s LEFT JOIN rens r ON s.ren = r.RENID)
SELECT b.boxname, b.boxtype, b.type, b.site, b.nic_management, b.nic_control, b.nic_data, n.RENID, n.intID
FROM boxes b LEFT JOIN nets n ON b.site = n.siteID
