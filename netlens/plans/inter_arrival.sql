-- Each packet with the gap to the previous packet of its flow in the same five-minute window.
WITH p AS (
    SELECT *, collectiontime - (((collectiontime % 300000000) + 300000000) % 300000000) AS ws FROM data_packets
)
SELECT collectiontime, measurementboxname, measurementboxip, ipversion, src_host, dest_host, src_host_port,
    dest_host_port, src_vm_ip, dest_vm_ip, src_vm_port, dest_vm_port, vni, vlan, protocol, tcp_window_size,
    databytes, capture_file, make_timestamp(ws) AS window_start,
    coalesce(collectiontime - lag(collectiontime) OVER (
        PARTITION BY ws, measurementboxname, src_host, dest_host, src_host_port, dest_host_port, src_vm_ip,
            dest_vm_ip, src_vm_port, dest_vm_port, vlan, protocol
        ORDER BY collectiontime), 0) AS ipat
FROM p
