-- IPv4 ICMP/TCP/UDP frames with whole headers and at least seven payload bytes.
WITH f AS (SELECT *, hex(frame) AS h, octet_length(frame) AS n FROM captured_frames),
g AS (
    SELECT *, ((CASE WHEN (12) >= 0 AND (12) < n THEN TRY_CAST('0x' || substr(h, 2 * (12) + 1, 2) AS INTEGER) END) * 256 + (CASE WHEN ((12) + 1) >= 0 AND ((12) + 1) < n THEN TRY_CAST('0x' || substr(h, 2 * ((12) + 1) + 1, 2) AS INTEGER) END)) AS etype, (CASE WHEN (14) >= 0 AND (14) < n THEN TRY_CAST('0x' || substr(h, 2 * (14) + 1, 2) AS INTEGER) END) >> 4 AS ver, 14 + ((CASE WHEN (14) >= 0 AND (14) < n THEN TRY_CAST('0x' || substr(h, 2 * (14) + 1, 2) AS INTEGER) END) & 15) * 4 AS l4, (CASE WHEN (23) >= 0 AND (23) < n THEN TRY_CAST('0x' || substr(h, 2 * (23) + 1, 2) AS INTEGER) END) AS proto,
        ((CASE WHEN (16) >= 0 AND (16) < n THEN TRY_CAST('0x' || substr(h, 2 * (16) + 1, 2) AS INTEGER) END) * 256 + (CASE WHEN ((16) + 1) >= 0 AND ((16) + 1) < n THEN TRY_CAST('0x' || substr(h, 2 * ((16) + 1) + 1, 2) AS INTEGER) END)) AS iplen
    FROM f
),
k AS (
    SELECT *, l4 + CASE WHEN proto = 6 THEN ((CASE WHEN (l4 + 12) >= 0 AND (l4 + 12) < n THEN TRY_CAST('0x' || substr(h, 2 * (l4 + 12) + 1, 2) AS INTEGER) END) >> 4) * 4 WHEN proto IN (1, 17) THEN 8 END AS hdr_end
    FROM g
)
SELECT collectiontime, measurementboxname, measurementboxip, frame FROM k WHERE coalesce(etype = 2048 AND ver = 4 AND proto IN (1, 6, 17) AND l4 <= n AND hdr_end <= n AND least(14 + iplen, n) - hdr_end >= 7, false)
