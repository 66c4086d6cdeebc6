-- Kept IPv4 frames decoded as control-plane packet rows of plane '1'.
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
kept AS (SELECT * FROM k WHERE coalesce(etype = 2048 AND ver = 4 AND proto IN (1, 6, 17) AND l4 <= n AND hdr_end <= n AND least(14 + iplen, n) - hdr_end >= 7, false))
SELECT collectiontime, '1' AS net_plane, measurementboxname, measurementboxip, 4 AS ipversion,
    (CASE WHEN (26) + 4 <= n THEN concat_ws('.', (CASE WHEN (26) >= 0 AND (26) < n THEN TRY_CAST('0x' || substr(h, 2 * (26) + 1, 2) AS INTEGER) END), (CASE WHEN ((26)+1) >= 0 AND ((26)+1) < n THEN TRY_CAST('0x' || substr(h, 2 * ((26)+1) + 1, 2) AS INTEGER) END), (CASE WHEN ((26)+2) >= 0 AND ((26)+2) < n THEN TRY_CAST('0x' || substr(h, 2 * ((26)+2) + 1, 2) AS INTEGER) END), (CASE WHEN ((26)+3) >= 0 AND ((26)+3) < n THEN TRY_CAST('0x' || substr(h, 2 * ((26)+3) + 1, 2) AS INTEGER) END)) END) AS src_host, (CASE WHEN (30) + 4 <= n THEN concat_ws('.', (CASE WHEN (30) >= 0 AND (30) < n THEN TRY_CAST('0x' || substr(h, 2 * (30) + 1, 2) AS INTEGER) END), (CASE WHEN ((30)+1) >= 0 AND ((30)+1) < n THEN TRY_CAST('0x' || substr(h, 2 * ((30)+1) + 1, 2) AS INTEGER) END), (CASE WHEN ((30)+2) >= 0 AND ((30)+2) < n THEN TRY_CAST('0x' || substr(h, 2 * ((30)+2) + 1, 2) AS INTEGER) END), (CASE WHEN ((30)+3) >= 0 AND ((30)+3) < n THEN TRY_CAST('0x' || substr(h, 2 * ((30)+3) + 1, 2) AS INTEGER) END)) END) AS dest_host,
    CASE WHEN proto = 1 THEN -1 WHEN proto IN (6, 17) THEN ((CASE WHEN (l4) >= 0 AND (l4) < n THEN TRY_CAST('0x' || substr(h, 2 * (l4) + 1, 2) AS INTEGER) END) * 256 + (CASE WHEN ((l4) + 1) >= 0 AND ((l4) + 1) < n THEN TRY_CAST('0x' || substr(h, 2 * ((l4) + 1) + 1, 2) AS INTEGER) END)) END AS src_host_port,
    CASE WHEN proto = 1 THEN -1 WHEN proto IN (6, 17) THEN ((CASE WHEN (l4 + 2) >= 0 AND (l4 + 2) < n THEN TRY_CAST('0x' || substr(h, 2 * (l4 + 2) + 1, 2) AS INTEGER) END) * 256 + (CASE WHEN ((l4 + 2) + 1) >= 0 AND ((l4 + 2) + 1) < n THEN TRY_CAST('0x' || substr(h, 2 * ((l4 + 2) + 1) + 1, 2) AS INTEGER) END)) END AS dest_host_port,
    proto AS protocol,
    CASE WHEN proto = 6 THEN ((CASE WHEN (l4 + 14) >= 0 AND (l4 + 14) < n THEN TRY_CAST('0x' || substr(h, 2 * (l4 + 14) + 1, 2) AS INTEGER) END) * 256 + (CASE WHEN ((l4 + 14) + 1) >= 0 AND ((l4 + 14) + 1) < n THEN TRY_CAST('0x' || substr(h, 2 * ((l4 + 14) + 1) + 1, 2) AS INTEGER) END)) WHEN proto IS NOT NULL THEN 0 END AS tcp_window_size,
    iplen AS databytes
FROM kept
