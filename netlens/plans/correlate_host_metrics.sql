-- Samples of the host of each end's latest VM record in range, within the range.
WITH req AS (
    SELECT DISTINCT src_vm_ip, src_vm_port, dest_vm_ip, protocol,
        collectiontime - (((collectiontime % 3600000000) + 3600000000) % 3600000000) AS rs
    FROM data_packets
),
ends AS (
    SELECT *, 'src' AS "end", src_vm_ip AS address FROM req
    UNION ALL SELECT *, 'dest' AS "end", dest_vm_ip AS address FROM req
),
ranked AS (
    SELECT e.*, i.host,
        row_number() OVER (PARTITION BY e.src_vm_ip, e.src_vm_port, e.dest_vm_ip, e.protocol, e.rs, e."end"
                           ORDER BY i.poll_ts DESC, i.host) AS rn
    FROM ends e JOIN instances i ON i.data_address = e.address
     AND epoch_us(i.poll_ts) BETWEEN e.rs AND e.rs + 3600000000
),
picked AS (SELECT * FROM ranked WHERE rn = 1)
SELECT p.src_vm_ip, p.src_vm_port, p.dest_vm_ip, p.protocol, make_timestamp(p.rs) AS range_start, p."end", p.host,
    s.ts, s.load5, s.mem_used, s.mem_free, s.space_used, s.space_free
FROM picked p JOIN host_samples s ON s.box = p.host AND epoch_us(s.ts) BETWEEN p.rs AND p.rs + 3600000000
