-- The host summary in the integrated layout.
SELECT window_start, box AS Box_ID, cpuload5 AS pcpuload5, system AS psystem, "user" AS puser, steal AS psteal,
    nice AS pnice, iowait AS piowait, idle AS pidle, total_memory AS ptotal_memory, free_memory AS pfree_memory,
    used_memory AS pused_memory, buffers AS pbuffers, cached AS pcached, total_disk AS ptotal_disk,
    free_disk AS pfree_disk, used_disk AS pused_disk,
    mgmt_bytes_sent AS pmgmt_bytes_sent, mgmt_bytes_recv AS pmgmt_bytes_recv,
    mgmt_packets_sent AS pmgmt_packets_sent, mgmt_packets_recv AS pmgmt_packets_recv,
    ctrl_bytes_sent AS pctrl_bytes_sent, ctrl_bytes_recv AS pctrl_bytes_recv,
    ctrl_packets_sent AS pctrl_packets_sent, ctrl_packets_recv AS pctrl_packets_recv,
    data_bytes_sent AS pdata_bytes_sent, data_bytes_recv AS pdata_bytes_recv,
    data_packets_sent AS pdata_packets_sent, data_packets_recv AS pdata_packets_recv,
    boxtype, site, RENID, intID
FROM ({{host_resource_summary}})
