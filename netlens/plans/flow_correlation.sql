-- Sightings of each hourly flow request at the box of each end (ranges include both ends).
WITH req AS (
    SELECT DISTINCT src_vm_ip, src_vm_port, dest_vm_ip, protocol,
        collectiontime - (((collectiontime % 3600000000) + 3600000000) % 3600000000) AS rs
    FROM data_packets
),
ends AS (
    SELECT *, 'src' AS "end", src_vm_ip AS address FROM req
    UNION ALL SELECT *, 'dest' AS "end", dest_vm_ip AS address FROM req
),
boxes_of AS (
    SELECT data_address, min(host) AS box FROM instances
    WHERE poll_ts = (SELECT max(poll_ts) FROM instances) AND data_address IS NOT NULL GROUP BY data_address
),
e AS (SELECT ends.*, b.box FROM ends LEFT JOIN boxes_of b ON ends.address = b.data_address)
SELECT e.src_vm_ip, e.src_vm_port, e.dest_vm_ip, e.protocol, make_timestamp(e.rs) AS range_start, e."end", e.box,
    count(p.collectiontime) AS records,
    make_timestamp(min(p.collectiontime)) AS first_seen, make_timestamp(max(p.collectiontime)) AS last_seen
FROM e LEFT JOIN data_packets p
  ON p.src_vm_ip = e.src_vm_ip AND p.src_vm_port = e.src_vm_port AND p.dest_vm_ip = e.dest_vm_ip
 AND p.protocol = e.protocol AND p.measurementboxname = e.box
 AND p.collectiontime BETWEEN e.rs AND e.rs + 3600000000
GROUP BY e.src_vm_ip, e.src_vm_port, e.dest_vm_ip, e.protocol, e.rs, e."end", e.box
