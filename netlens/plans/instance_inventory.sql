-- The current VM table: one row per uuid of the latest listing, normalised.
SELECT DISTINCT uuid, trim(name) AS name, CASE WHEN state = 'ACTIVE' THEN 'Running' ELSE state END AS state,
    power_state, tenantname, ostenantid, TRY_CAST(trim(vlanid) AS INTEGER) AS vlanid, host, data_address,
    control_address, poll_ts
FROM instances WHERE poll_ts = (SELECT max(poll_ts) FROM instances)
