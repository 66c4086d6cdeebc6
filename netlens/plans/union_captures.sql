-- Typed data-plane packets plus the accepted data-plane capture lines, as one bag.
WITH files AS ({{capture_file_ingest}})
SELECT *, 'table' AS source FROM data_packets
UNION ALL
SELECT collectiontime, measurementboxname, measurementboxip, ipversion, src_host, dest_host, src_host_port,
    dest_host_port, src_vm_ip, dest_vm_ip, src_vm_port, dest_vm_port, vni, vlan, protocol, tcp_window_size,
    databytes, capture_file, 'file' AS source
FROM files WHERE plane = 'data'
