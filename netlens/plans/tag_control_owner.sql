-- Control packets with the tenant and VM owning their source address in the latest listing.
WITH owners AS (
    SELECT DISTINCT control_address, ostenantid, tenantname, trim(name) AS name
    FROM instances WHERE poll_ts = (SELECT max(poll_ts) FROM instances)
)
SELECT p.*, o.ostenantid AS tenantid, o.tenantname, o.name AS vmid
FROM control_packets p LEFT JOIN owners o ON p.src_host = o.control_address
