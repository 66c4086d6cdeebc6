-- One time-series point per packet.
SELECT make_timestamp(collectiontime) AS time, 'packet' AS measurement,
    map_from_entries(list_filter([
        {'k': 'host', 'v': measurementboxname}, {'k': 'src', 'v': src_vm_ip}, {'k': 'dst', 'v': dest_vm_ip},
        {'k': 'sport', 'v': src_vm_port::VARCHAR}, {'k': 'dport', 'v': dest_vm_port::VARCHAR},
        {'k': 'vlan', 'v': vlan::VARCHAR}], lambda e: e.v IS NOT NULL)) AS tags,
    databytes AS length, ipversion, protocol, tcp_window_size AS "window"
FROM data_packets
