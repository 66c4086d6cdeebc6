-- Every packet with the name of the VM of its source address in the latest listing.
WITH vms AS (
    SELECT DISTINCT data_address AS dataip, trim(name) AS vmid
    FROM instances WHERE poll_ts = (SELECT max(poll_ts) FROM instances) AND data_address IS NOT NULL
)
SELECT p.*, v.vmid FROM data_packets p LEFT JOIN vms v ON p.src_vm_ip = v.dataip
