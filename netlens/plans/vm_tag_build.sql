-- The VM tag table of the latest listing.
SELECT DISTINCT ostenantid AS tenantid, tenantname, host AS hostid, uuid, trim(name) AS vmid,
    control_address AS controlip, data_address AS dataip
FROM instances WHERE poll_ts = (SELECT max(poll_ts) FROM instances)
