-- VM records at each end's address within each hourly request's range (both ends inclusive).
WITH req AS (
    SELECT DISTINCT src_vm_ip, src_vm_port, dest_vm_ip, protocol,
        collectiontime - (((collectiontime % 3600000000) + 3600000000) % 3600000000) AS rs
    FROM data_packets
),
ends AS (
    SELECT *, 'src' AS "end", src_vm_ip AS address FROM req
    UNION ALL SELECT *, 'dest' AS "end", dest_vm_ip AS address FROM req
),
recs AS (SELECT DISTINCT data_address, poll_ts, uuid, trim(name) AS name, host, state FROM instances)
SELECT e.src_vm_ip, e.src_vm_port, e.dest_vm_ip, e.protocol, make_timestamp(e.rs) AS range_start, e."end",
    r.poll_ts, r.uuid, r.name, r.host, r.state
FROM ends e JOIN recs r ON r.data_address = e.address
 AND epoch_us(r.poll_ts) BETWEEN e.rs AND e.rs + 3600000000
