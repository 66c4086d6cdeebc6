-- Conversations of two VM endpoints whose packets are at most five minutes apart, with what each side sent.
WITH p AS (
    SELECT protocol, collectiontime AS t, databytes,
        (src_vm_ip, src_vm_port) <= (dest_vm_ip, dest_vm_port) AS low,
        CASE WHEN low THEN {'ip': src_vm_ip, 'port': src_vm_port} ELSE {'ip': dest_vm_ip, 'port': dest_vm_port} END AS a,
        CASE WHEN low THEN {'ip': dest_vm_ip, 'port': dest_vm_port} ELSE {'ip': src_vm_ip, 'port': src_vm_port} END AS b
    FROM (SELECT DISTINCT * FROM data_packets)
),
gaps AS (SELECT *, t - lag(t) OVER (PARTITION BY protocol, a, b ORDER BY t) > 300000000 AS begins FROM p),
numbered AS (SELECT *, count(*) FILTER (begins) OVER (PARTITION BY protocol, a, b ORDER BY t) AS n FROM gaps),
sessions AS (
    SELECT protocol, a, b, min(t) AS first_t, max(t) AS last_t,
        coalesce(min(t) FILTER (low) = min(t), false) AS a_began,
        count(*) FILTER (low) AS a_packets, coalesce(sum(databytes) FILTER (low), 0) AS a_bytes,
        count(*) FILTER (NOT low) AS b_packets, coalesce(sum(databytes) FILTER (NOT low), 0) AS b_bytes
    FROM numbered GROUP BY protocol, a, b, n
)
SELECT protocol, if(a_began, a.ip, b.ip) AS client_ip, if(a_began, a.port, b.port) AS client_port,
    if(a_began, b.ip, a.ip) AS server_ip, if(a_began, b.port, a.port) AS server_port,
    make_timestamp(first_t) AS start_ts, make_timestamp(last_t) AS end_ts,
    if(a_began, a_packets, b_packets) AS client_packets, if(a_began, a_bytes, b_bytes)::BIGINT AS client_bytes,
    if(a_began, b_packets, a_packets) AS server_packets, if(a_began, b_bytes, a_bytes)::BIGINT AS server_bytes
FROM sessions
