-- Packets without capture-box IP, IP version and VNI.
SELECT collectiontime, measurementboxname, src_host, dest_host, src_host_port, dest_host_port,
    src_vm_ip, dest_vm_ip, src_vm_port, dest_vm_port, vlan, protocol, tcp_window_size, databytes, capture_file
FROM data_packets
