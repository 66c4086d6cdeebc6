-- Capture-file lines of both planes read by position; lines that do not fit are left out.
WITH l AS (
    SELECT capture_file, line_no, any_value(line) AS line FROM capture_lines GROUP BY capture_file, line_no
),
p AS (
    SELECT capture_file, line_no,
        CASE WHEN starts_with(capture_file, 'data-plane/') THEN 'data'
             WHEN starts_with(capture_file, 'control-plane/') THEN 'control' END AS plane,
        list_transform(string_split(regexp_replace(line, '\r$', ''), ','), lambda f: trim(f, ' ')) AS f,
        trim(regexp_replace(line, '\r$', '')) = '' AS blank
    FROM l
),
ok AS (
    SELECT * FROM p
    WHERE NOT blank AND ((plane = 'data' AND len(f) = 17) OR (plane = 'control' AND len(f) = 12))
      AND list_bool_and(list_transform(f, lambda x: x <> ''))
),
typed AS (
    SELECT capture_file, line_no, plane,
        CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS collectiontime,
        f, [2, 5, 8, 9] AS ints_control, [4, 7, 8, 11, 12, 13, 14, 15, 16, 17] AS ints_data
    FROM ok
),
checked AS (
    SELECT * FROM typed
    WHERE collectiontime IS NOT NULL
      AND CASE plane
            WHEN 'data' THEN list_bool_and(list_transform([4, 7, 8, 11, 12, 13, 14, 15, 16, 17],
                 lambda i: regexp_full_match(f[i], '[+-]?[0-9]+') AND TRY_CAST(f[i] AS INTEGER) IS NOT NULL))
            ELSE list_bool_and(list_transform([5, 8, 9, 10, 11, 12],
                 lambda i: regexp_full_match(f[i], '[+-]?[0-9]+') AND TRY_CAST(f[i] AS INTEGER) IS NOT NULL)) END
)
SELECT capture_file, line_no, plane, collectiontime,
    CASE WHEN plane = 'control' THEN f[2] END AS net_plane,
    CASE WHEN plane = 'data' THEN f[2] ELSE f[3] END AS measurementboxname,
    CASE WHEN plane = 'data' THEN f[3] ELSE f[4] END AS measurementboxip,
    TRY_CAST(CASE WHEN plane = 'data' THEN f[4] ELSE f[5] END AS INTEGER) AS ipversion,
    CASE WHEN plane = 'data' THEN f[5] ELSE f[6] END AS src_host,
    CASE WHEN plane = 'data' THEN f[6] ELSE f[7] END AS dest_host,
    TRY_CAST(CASE WHEN plane = 'data' THEN f[7] ELSE f[8] END AS INTEGER) AS src_host_port,
    TRY_CAST(CASE WHEN plane = 'data' THEN f[8] ELSE f[9] END AS INTEGER) AS dest_host_port,
    CASE WHEN plane = 'data' THEN f[9] END AS src_vm_ip,
    CASE WHEN plane = 'data' THEN f[10] END AS dest_vm_ip,
    CASE WHEN plane = 'data' THEN TRY_CAST(f[11] AS INTEGER) END AS src_vm_port,
    CASE WHEN plane = 'data' THEN TRY_CAST(f[12] AS INTEGER) END AS dest_vm_port,
    CASE WHEN plane = 'data' THEN TRY_CAST(f[13] AS INTEGER) END AS vni,
    CASE WHEN plane = 'data' THEN TRY_CAST(f[14] AS INTEGER) END AS vlan,
    TRY_CAST(CASE WHEN plane = 'data' THEN f[15] ELSE f[10] END AS INTEGER) AS protocol,
    TRY_CAST(CASE WHEN plane = 'data' THEN f[16] ELSE f[11] END AS INTEGER) AS tcp_window_size,
    TRY_CAST(CASE WHEN plane = 'data' THEN f[17] ELSE f[12] END AS INTEGER) AS databytes
FROM checked
