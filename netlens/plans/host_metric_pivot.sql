-- One wide host sample per box metric message of a registered box.
WITH msgs AS (SELECT DISTINCT msg_id, value FROM telemetry_messages WHERE topic = 'box-metrics'),
e AS (
    SELECT msg_id, unnest(from_json(value, '["json"]')) AS p,
        generate_subscripts(from_json(value, '["json"]'), 1) AS pos
    FROM msgs WHERE json_valid(value) AND json_type(value) = 'ARRAY'
),
firsts AS (
    SELECT msg_id, json_extract_string(p, '$.namespace') AS ns, arg_min(json_extract_string(p, '$.data'), pos) AS data
    FROM e WHERE json_type(p) = 'OBJECT' AND json_extract_string(p, '$.namespace') IS NOT NULL GROUP BY 1, 2
),
head AS (
    SELECT msg_id, json_extract_string(p, '$.tags.BoxID') AS entity, json_extract_string(p, '$.timestamp') AS ts_text
    FROM e WHERE pos = 1
),
maps AS (SELECT msg_id, map_from_entries(list({'k': ns, 'v': data})) AS m FROM firsts GROUP BY msg_id),
t AS (
    SELECT h.msg_id, h.entity, maps.m,
        regexp_extract(h.ts_text, '^(\d{4}-\d{2}-\d{2})[Tt ](\d{2}:\d{2}:\d{2})(?:\.(\d{1,9}))?([Zz]|[+-]\d{2}:\d{2})$',
                       ['d', 't', 'frac', 'zone']) AS parts
    FROM head h JOIN maps ON h.msg_id = maps.msg_id
),
w AS (
    SELECT *,
        CASE WHEN parts.d <> '' THEN make_timestamp(
            (epoch(try_strptime(parts.d || ' ' || parts.t, '%Y-%m-%d %H:%M:%S'))::BIGINT
             - CASE WHEN upper(parts.zone) = 'Z' THEN 0
                    ELSE (CASE WHEN starts_with(parts.zone, '-') THEN -1 ELSE 1 END)
                         * (TRY_CAST(substr(parts.zone, 2, 2) AS BIGINT) * 3600 + TRY_CAST(substr(parts.zone, 5, 2) AS BIGINT) * 60)
               END) * 1000000 + TRY_CAST(substr(rpad(parts.frac, 9, '0'), 1, 6) AS BIGINT)) END AS ts
    FROM t
),
b AS (SELECT boxname, min(nic_management) AS nic_management, min(nic_control) AS nic_control, min(nic_data) AS nic_data FROM boxes GROUP BY boxname)
SELECT w.msg_id, w.ts, w.entity AS box,
    TRY_CAST(trim(m['/intel/psutil/load/load1']) AS DOUBLE) AS load1,
    TRY_CAST(trim(m['/intel/psutil/load/load5']) AS DOUBLE) AS load5,
    TRY_CAST(trim(m['/intel/psutil/load/load15']) AS DOUBLE) AS load15,
    TRY_CAST(trim(m['/intel/linux/iostat/avg-cpu/%system']) AS DOUBLE) AS system,
    TRY_CAST(trim(m['/intel/linux/iostat/avg-cpu/%user']) AS DOUBLE) AS user,
    TRY_CAST(trim(m['/intel/linux/iostat/avg-cpu/%steal']) AS DOUBLE) AS steal,
    TRY_CAST(trim(m['/intel/linux/iostat/avg-cpu/%nice']) AS DOUBLE) AS nice,
    TRY_CAST(trim(m['/intel/linux/iostat/avg-cpu/%iowait']) AS DOUBLE) AS iowait,
    TRY_CAST(trim(m['/intel/linux/iostat/avg-cpu/%idle']) AS DOUBLE) AS idle,
    CASE WHEN regexp_full_match(trim(m['/intel/procfs/meminfo/mem_total']), '[+-]?[0-9]+') THEN TRY_CAST(trim(m['/intel/procfs/meminfo/mem_total']) AS BIGINT) END AS mem_total,
    CASE WHEN regexp_full_match(trim(m['/intel/procfs/meminfo/mem_used']), '[+-]?[0-9]+') THEN TRY_CAST(trim(m['/intel/procfs/meminfo/mem_used']) AS BIGINT) END AS mem_used,
    CASE WHEN regexp_full_match(trim(m['/intel/procfs/meminfo/mem_free']), '[+-]?[0-9]+') THEN TRY_CAST(trim(m['/intel/procfs/meminfo/mem_free']) AS BIGINT) END AS mem_free,
    CASE WHEN regexp_full_match(trim(m['/intel/procfs/meminfo/mem_available']), '[+-]?[0-9]+') THEN TRY_CAST(trim(m['/intel/procfs/meminfo/mem_available']) AS BIGINT) END AS mem_available,
    CASE WHEN regexp_full_match(trim(m['/intel/procfs/meminfo/buffers']), '[+-]?[0-9]+') THEN TRY_CAST(trim(m['/intel/procfs/meminfo/buffers']) AS BIGINT) END AS buffers,
    CASE WHEN regexp_full_match(trim(m['/intel/procfs/meminfo/cached']), '[+-]?[0-9]+') THEN TRY_CAST(trim(m['/intel/procfs/meminfo/cached']) AS BIGINT) END AS cached,
    CASE WHEN regexp_full_match(trim(m['/intel/procfs/filesystem/rootfs/space_used']), '[+-]?[0-9]+') THEN TRY_CAST(trim(m['/intel/procfs/filesystem/rootfs/space_used']) AS BIGINT) END + CASE WHEN regexp_full_match(trim(m['/intel/procfs/filesystem/rootfs/space_free']), '[+-]?[0-9]+') THEN TRY_CAST(trim(m['/intel/procfs/filesystem/rootfs/space_free']) AS BIGINT) END AS space_total,
    CASE WHEN regexp_full_match(trim(m['/intel/procfs/filesystem/rootfs/space_used']), '[+-]?[0-9]+') THEN TRY_CAST(trim(m['/intel/procfs/filesystem/rootfs/space_used']) AS BIGINT) END AS space_used,
    CASE WHEN regexp_full_match(trim(m['/intel/procfs/filesystem/rootfs/space_free']), '[+-]?[0-9]+') THEN TRY_CAST(trim(m['/intel/procfs/filesystem/rootfs/space_free']) AS BIGINT) END AS space_free,
    m['/intel/procfs/filesystem/rootfs/device_name'] AS device_name,
    b.nic_management AS mgmt_interface,
    CASE WHEN b.nic_management IS NOT NULL THEN CASE WHEN regexp_full_match(trim(m['/intel/procfs/iface/' || b.nic_management || '/bytes_sent']), '[+-]?[0-9]+') THEN TRY_CAST(trim(m['/intel/procfs/iface/' || b.nic_management || '/bytes_sent']) AS BIGINT) END END AS mgmt_bytes_sent,
    CASE WHEN b.nic_management IS NOT NULL THEN CASE WHEN regexp_full_match(trim(m['/intel/procfs/iface/' || b.nic_management || '/bytes_recv']), '[+-]?[0-9]+') THEN TRY_CAST(trim(m['/intel/procfs/iface/' || b.nic_management || '/bytes_recv']) AS BIGINT) END END AS mgmt_bytes_recv,
    CASE WHEN b.nic_management IS NOT NULL THEN CASE WHEN regexp_full_match(trim(m['/intel/procfs/iface/' || b.nic_management || '/packets_sent']), '[+-]?[0-9]+') THEN TRY_CAST(trim(m['/intel/procfs/iface/' || b.nic_management || '/packets_sent']) AS BIGINT) END END AS mgmt_packets_sent,
    CASE WHEN b.nic_management IS NOT NULL THEN CASE WHEN regexp_full_match(trim(m['/intel/procfs/iface/' || b.nic_management || '/packets_recv']), '[+-]?[0-9]+') THEN TRY_CAST(trim(m['/intel/procfs/iface/' || b.nic_management || '/packets_recv']) AS BIGINT) END END AS mgmt_packets_recv,
    b.nic_control AS ctrl_interface,
    CASE WHEN b.nic_control IS NOT NULL THEN CASE WHEN regexp_full_match(trim(m['/intel/procfs/iface/' || b.nic_control || '/bytes_sent']), '[+-]?[0-9]+') THEN TRY_CAST(trim(m['/intel/procfs/iface/' || b.nic_control || '/bytes_sent']) AS BIGINT) END END AS ctrl_bytes_sent,
    CASE WHEN b.nic_control IS NOT NULL THEN CASE WHEN regexp_full_match(trim(m['/intel/procfs/iface/' || b.nic_control || '/bytes_recv']), '[+-]?[0-9]+') THEN TRY_CAST(trim(m['/intel/procfs/iface/' || b.nic_control || '/bytes_recv']) AS BIGINT) END END AS ctrl_bytes_recv,
    CASE WHEN b.nic_control IS NOT NULL THEN CASE WHEN regexp_full_match(trim(m['/intel/procfs/iface/' || b.nic_control || '/packets_sent']), '[+-]?[0-9]+') THEN TRY_CAST(trim(m['/intel/procfs/iface/' || b.nic_control || '/packets_sent']) AS BIGINT) END END AS ctrl_packets_sent,
    CASE WHEN b.nic_control IS NOT NULL THEN CASE WHEN regexp_full_match(trim(m['/intel/procfs/iface/' || b.nic_control || '/packets_recv']), '[+-]?[0-9]+') THEN TRY_CAST(trim(m['/intel/procfs/iface/' || b.nic_control || '/packets_recv']) AS BIGINT) END END AS ctrl_packets_recv,
    b.nic_data AS data_interface,
    CASE WHEN b.nic_data IS NOT NULL THEN CASE WHEN regexp_full_match(trim(m['/intel/procfs/iface/' || b.nic_data || '/bytes_sent']), '[+-]?[0-9]+') THEN TRY_CAST(trim(m['/intel/procfs/iface/' || b.nic_data || '/bytes_sent']) AS BIGINT) END END AS data_bytes_sent,
    CASE WHEN b.nic_data IS NOT NULL THEN CASE WHEN regexp_full_match(trim(m['/intel/procfs/iface/' || b.nic_data || '/bytes_recv']), '[+-]?[0-9]+') THEN TRY_CAST(trim(m['/intel/procfs/iface/' || b.nic_data || '/bytes_recv']) AS BIGINT) END END AS data_bytes_recv,
    CASE WHEN b.nic_data IS NOT NULL THEN CASE WHEN regexp_full_match(trim(m['/intel/procfs/iface/' || b.nic_data || '/packets_sent']), '[+-]?[0-9]+') THEN TRY_CAST(trim(m['/intel/procfs/iface/' || b.nic_data || '/packets_sent']) AS BIGINT) END END AS data_packets_sent,
    CASE WHEN b.nic_data IS NOT NULL THEN CASE WHEN regexp_full_match(trim(m['/intel/procfs/iface/' || b.nic_data || '/packets_recv']), '[+-]?[0-9]+') THEN TRY_CAST(trim(m['/intel/procfs/iface/' || b.nic_data || '/packets_recv']) AS BIGINT) END END AS data_packets_recv
FROM w JOIN b ON w.entity = b.boxname
