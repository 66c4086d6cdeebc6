-- VXLAN frames with a whole VXLAN header decoded as data-plane packet rows.
WITH f AS (SELECT *, hex(frame) AS h, octet_length(frame) AS n FROM captured_frames),
g AS (
    SELECT *, ((CASE WHEN (12) >= 0 AND (12) < n THEN TRY_CAST('0x' || substr(h, 2 * (12) + 1, 2) AS INTEGER) END) * 256 + (CASE WHEN ((12) + 1) >= 0 AND ((12) + 1) < n THEN TRY_CAST('0x' || substr(h, 2 * ((12) + 1) + 1, 2) AS INTEGER) END)) AS etype, (CASE WHEN (14) >= 0 AND (14) < n THEN TRY_CAST('0x' || substr(h, 2 * (14) + 1, 2) AS INTEGER) END) >> 4 AS ver, 14 + ((CASE WHEN (14) >= 0 AND (14) < n THEN TRY_CAST('0x' || substr(h, 2 * (14) + 1, 2) AS INTEGER) END) & 15) * 4 AS l4, (CASE WHEN (23) >= 0 AND (23) < n THEN TRY_CAST('0x' || substr(h, 2 * (23) + 1, 2) AS INTEGER) END) AS proto,
        ((CASE WHEN (16) >= 0 AND (16) < n THEN TRY_CAST('0x' || substr(h, 2 * (16) + 1, 2) AS INTEGER) END) * 256 + (CASE WHEN ((16) + 1) >= 0 AND ((16) + 1) < n THEN TRY_CAST('0x' || substr(h, 2 * ((16) + 1) + 1, 2) AS INTEGER) END)) AS iplen
    FROM f
),
k AS (
    SELECT *, l4 + CASE WHEN proto = 6 THEN ((CASE WHEN (l4 + 12) >= 0 AND (l4 + 12) < n THEN TRY_CAST('0x' || substr(h, 2 * (l4 + 12) + 1, 2) AS INTEGER) END) >> 4) * 4 WHEN proto IN (1, 17) THEN 8 END AS hdr_end
    FROM g
),
vk AS (SELECT * FROM k WHERE coalesce(etype = 2048 AND ver = 4 AND proto = 17 AND l4 + 8 <= n AND ((CASE WHEN (l4 + 2) >= 0 AND (l4 + 2) < n THEN TRY_CAST('0x' || substr(h, 2 * (l4 + 2) + 1, 2) AS INTEGER) END) * 256 + (CASE WHEN ((l4 + 2) + 1) >= 0 AND ((l4 + 2) + 1) < n THEN TRY_CAST('0x' || substr(h, 2 * ((l4 + 2) + 1) + 1, 2) AS INTEGER) END)) = 4789, false) AND l4 + 16 <= n),
v1 AS (
    SELECT *, l4 + 16 AS inner_eth, (CASE WHEN (l4 + 12) >= 0 AND (l4 + 12) < n THEN TRY_CAST('0x' || substr(h, 2 * (l4 + 12) + 1, 2) AS INTEGER) END) * 65536 + ((CASE WHEN (l4 + 13) >= 0 AND (l4 + 13) < n THEN TRY_CAST('0x' || substr(h, 2 * (l4 + 13) + 1, 2) AS INTEGER) END) * 256 + (CASE WHEN ((l4 + 13) + 1) >= 0 AND ((l4 + 13) + 1) < n THEN TRY_CAST('0x' || substr(h, 2 * ((l4 + 13) + 1) + 1, 2) AS INTEGER) END)) AS vni, ((CASE WHEN (l4 + 28) >= 0 AND (l4 + 28) < n THEN TRY_CAST('0x' || substr(h, 2 * (l4 + 28) + 1, 2) AS INTEGER) END) * 256 + (CASE WHEN ((l4 + 28) + 1) >= 0 AND ((l4 + 28) + 1) < n THEN TRY_CAST('0x' || substr(h, 2 * ((l4 + 28) + 1) + 1, 2) AS INTEGER) END)) AS ietype
    FROM vk
),
v2 AS (
    SELECT *,
        CASE WHEN ietype = 33024 THEN ((CASE WHEN (inner_eth + 14) >= 0 AND (inner_eth + 14) < n THEN TRY_CAST('0x' || substr(h, 2 * (inner_eth + 14) + 1, 2) AS INTEGER) END) * 256 + (CASE WHEN ((inner_eth + 14) + 1) >= 0 AND ((inner_eth + 14) + 1) < n THEN TRY_CAST('0x' || substr(h, 2 * ((inner_eth + 14) + 1) + 1, 2) AS INTEGER) END)) & 4095 END AS vlan,
        CASE WHEN ietype = 33024 THEN ((CASE WHEN (inner_eth + 16) >= 0 AND (inner_eth + 16) < n THEN TRY_CAST('0x' || substr(h, 2 * (inner_eth + 16) + 1, 2) AS INTEGER) END) * 256 + (CASE WHEN ((inner_eth + 16) + 1) >= 0 AND ((inner_eth + 16) + 1) < n THEN TRY_CAST('0x' || substr(h, 2 * ((inner_eth + 16) + 1) + 1, 2) AS INTEGER) END)) ELSE ietype END AS iptype,
        CASE WHEN ietype = 33024 THEN inner_eth + 18 ELSE inner_eth + 14 END AS iip
    FROM v1
),
v3 AS (
    SELECT *, coalesce(iptype = 2048 AND (CASE WHEN (iip) >= 0 AND (iip) < n THEN TRY_CAST('0x' || substr(h, 2 * (iip) + 1, 2) AS INTEGER) END) >> 4 = 4, false) AS v4,
        iip + ((CASE WHEN (iip) >= 0 AND (iip) < n THEN TRY_CAST('0x' || substr(h, 2 * (iip) + 1, 2) AS INTEGER) END) & 15) * 4 AS il4
    FROM v2
),
v4 AS (SELECT *, CASE WHEN v4 THEN (CASE WHEN (iip + 9) >= 0 AND (iip + 9) < n THEN TRY_CAST('0x' || substr(h, 2 * (iip + 9) + 1, 2) AS INTEGER) END) END AS iproto FROM v3),
vx AS (
    SELECT *,
        CASE WHEN v4 THEN (CASE WHEN (iip + 12) + 4 <= n THEN concat_ws('.', (CASE WHEN (iip + 12) >= 0 AND (iip + 12) < n THEN TRY_CAST('0x' || substr(h, 2 * (iip + 12) + 1, 2) AS INTEGER) END), (CASE WHEN ((iip + 12)+1) >= 0 AND ((iip + 12)+1) < n THEN TRY_CAST('0x' || substr(h, 2 * ((iip + 12)+1) + 1, 2) AS INTEGER) END), (CASE WHEN ((iip + 12)+2) >= 0 AND ((iip + 12)+2) < n THEN TRY_CAST('0x' || substr(h, 2 * ((iip + 12)+2) + 1, 2) AS INTEGER) END), (CASE WHEN ((iip + 12)+3) >= 0 AND ((iip + 12)+3) < n THEN TRY_CAST('0x' || substr(h, 2 * ((iip + 12)+3) + 1, 2) AS INTEGER) END)) END) END AS src_vm_ip, CASE WHEN v4 THEN (CASE WHEN (iip + 16) + 4 <= n THEN concat_ws('.', (CASE WHEN (iip + 16) >= 0 AND (iip + 16) < n THEN TRY_CAST('0x' || substr(h, 2 * (iip + 16) + 1, 2) AS INTEGER) END), (CASE WHEN ((iip + 16)+1) >= 0 AND ((iip + 16)+1) < n THEN TRY_CAST('0x' || substr(h, 2 * ((iip + 16)+1) + 1, 2) AS INTEGER) END), (CASE WHEN ((iip + 16)+2) >= 0 AND ((iip + 16)+2) < n THEN TRY_CAST('0x' || substr(h, 2 * ((iip + 16)+2) + 1, 2) AS INTEGER) END), (CASE WHEN ((iip + 16)+3) >= 0 AND ((iip + 16)+3) < n THEN TRY_CAST('0x' || substr(h, 2 * ((iip + 16)+3) + 1, 2) AS INTEGER) END)) END) END AS dest_vm_ip,
        CASE WHEN iproto = 1 THEN -1 WHEN iproto IN (6, 17) THEN ((CASE WHEN (il4) >= 0 AND (il4) < n THEN TRY_CAST('0x' || substr(h, 2 * (il4) + 1, 2) AS INTEGER) END) * 256 + (CASE WHEN ((il4) + 1) >= 0 AND ((il4) + 1) < n THEN TRY_CAST('0x' || substr(h, 2 * ((il4) + 1) + 1, 2) AS INTEGER) END)) END AS src_vm_port,
        CASE WHEN iproto = 1 THEN -1 WHEN iproto IN (6, 17) THEN ((CASE WHEN (il4 + 2) >= 0 AND (il4 + 2) < n THEN TRY_CAST('0x' || substr(h, 2 * (il4 + 2) + 1, 2) AS INTEGER) END) * 256 + (CASE WHEN ((il4 + 2) + 1) >= 0 AND ((il4 + 2) + 1) < n THEN TRY_CAST('0x' || substr(h, 2 * ((il4 + 2) + 1) + 1, 2) AS INTEGER) END)) END AS dest_vm_port,
        CASE WHEN iproto = 6 THEN ((CASE WHEN (il4 + 14) >= 0 AND (il4 + 14) < n THEN TRY_CAST('0x' || substr(h, 2 * (il4 + 14) + 1, 2) AS INTEGER) END) * 256 + (CASE WHEN ((il4 + 14) + 1) >= 0 AND ((il4 + 14) + 1) < n THEN TRY_CAST('0x' || substr(h, 2 * ((il4 + 14) + 1) + 1, 2) AS INTEGER) END)) WHEN iproto IS NOT NULL THEN 0 END AS tcp_window_size
    FROM v4
)
SELECT collectiontime, measurementboxname, measurementboxip, 4 AS ipversion, (CASE WHEN (26) + 4 <= n THEN concat_ws('.', (CASE WHEN (26) >= 0 AND (26) < n THEN TRY_CAST('0x' || substr(h, 2 * (26) + 1, 2) AS INTEGER) END), (CASE WHEN ((26)+1) >= 0 AND ((26)+1) < n THEN TRY_CAST('0x' || substr(h, 2 * ((26)+1) + 1, 2) AS INTEGER) END), (CASE WHEN ((26)+2) >= 0 AND ((26)+2) < n THEN TRY_CAST('0x' || substr(h, 2 * ((26)+2) + 1, 2) AS INTEGER) END), (CASE WHEN ((26)+3) >= 0 AND ((26)+3) < n THEN TRY_CAST('0x' || substr(h, 2 * ((26)+3) + 1, 2) AS INTEGER) END)) END) AS src_host, (CASE WHEN (30) + 4 <= n THEN concat_ws('.', (CASE WHEN (30) >= 0 AND (30) < n THEN TRY_CAST('0x' || substr(h, 2 * (30) + 1, 2) AS INTEGER) END), (CASE WHEN ((30)+1) >= 0 AND ((30)+1) < n THEN TRY_CAST('0x' || substr(h, 2 * ((30)+1) + 1, 2) AS INTEGER) END), (CASE WHEN ((30)+2) >= 0 AND ((30)+2) < n THEN TRY_CAST('0x' || substr(h, 2 * ((30)+2) + 1, 2) AS INTEGER) END), (CASE WHEN ((30)+3) >= 0 AND ((30)+3) < n THEN TRY_CAST('0x' || substr(h, 2 * ((30)+3) + 1, 2) AS INTEGER) END)) END) AS dest_host,
    ((CASE WHEN (l4) >= 0 AND (l4) < n THEN TRY_CAST('0x' || substr(h, 2 * (l4) + 1, 2) AS INTEGER) END) * 256 + (CASE WHEN ((l4) + 1) >= 0 AND ((l4) + 1) < n THEN TRY_CAST('0x' || substr(h, 2 * ((l4) + 1) + 1, 2) AS INTEGER) END)) AS src_host_port, ((CASE WHEN (l4 + 2) >= 0 AND (l4 + 2) < n THEN TRY_CAST('0x' || substr(h, 2 * (l4 + 2) + 1, 2) AS INTEGER) END) * 256 + (CASE WHEN ((l4 + 2) + 1) >= 0 AND ((l4 + 2) + 1) < n THEN TRY_CAST('0x' || substr(h, 2 * ((l4 + 2) + 1) + 1, 2) AS INTEGER) END)) AS dest_host_port, src_vm_ip, dest_vm_ip, src_vm_port, dest_vm_port,
    vni, vlan, iproto AS protocol, tcp_window_size, iplen AS databytes
FROM vx
