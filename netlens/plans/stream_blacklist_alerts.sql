-- One alert per hour, listed address and address it exchanged packets with.
WITH listed AS (
    SELECT DISTINCT trim(regexp_replace(line, '\r$', '')) AS ip
    FROM config_files WHERE file = 'blacklist.csv' AND trim(regexp_replace(line, '\r$', '')) <> ''
)
SELECT date_trunc('hour', make_timestamp(collectiontime)) AS hour, src_vm_ip AS listed_ip, dest_vm_ip AS peer_ip
FROM data_packets WHERE src_vm_ip IN (SELECT ip FROM listed)
UNION SELECT date_trunc('hour', make_timestamp(collectiontime)), dest_vm_ip, src_vm_ip
FROM data_packets WHERE dest_vm_ip IN (SELECT ip FROM listed)
