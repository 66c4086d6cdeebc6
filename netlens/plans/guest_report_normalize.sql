-- Guest monitoring reports as one row per report.
WITH g AS (
    SELECT poll_ts, box, coalesce(output, '') AS o FROM device_polls WHERE kind = 'guest'
),
f AS (
    SELECT poll_ts, box AS vm,
        nullif(trim(regexp_extract(o, '(?m)^Hostname:[ \t]*([^\r\n]*)', 1)), '') AS hostname,
        string_split_regex(coalesce(nullif(trim(regexp_extract(o, '(?m)^Internal IP:[ \t]*([^\r\n]*)', 1)), ''), ''), '\s+') AS ips,
        nullif(trim(regexp_extract(o, '(?m)^External IP:[ \t]*([^\r\n]*)', 1)), '') AS external_ip,
        string_split_regex(coalesce(nullif(trim(regexp_extract(o, '(?m)^Load Average:[ \t]*([^\r\n]*)', 1)), ''), ''), '\s+') AS loads,
        string_split_regex(coalesce(nullif(trim(regexp_extract(o, '(?m)^Mem:[ \t]*([^\r\n]*)', 1)), ''), ''), '\s+') AS mem,
        string_split_regex(coalesce(nullif(trim(regexp_extract(o, '(?m)^Disk:[ \t]*([^\r\n]*)', 1)), ''), ''), '\s+') AS disk
    FROM g
)
SELECT poll_ts, vm, hostname, nullif(ips[1], '') AS control_ip, nullif(ips[2], '') AS data_ip, external_ip,
    CASE WHEN starts_with(external_ip, '<!DOCTYPE') THEN 0.0 ELSE TRY_CAST(loads[1] AS DOUBLE) END AS load1,
    CASE WHEN starts_with(external_ip, '<!DOCTYPE') THEN 0.0 ELSE TRY_CAST(loads[2] AS DOUBLE) END AS load5,
    CASE WHEN starts_with(external_ip, '<!DOCTYPE') THEN 0.0 ELSE TRY_CAST(loads[3] AS DOUBLE) END AS load15,
    TRY_CAST(mem[1] AS BIGINT) AS mem_total_mb, TRY_CAST(mem[2] AS BIGINT) AS mem_used_mb,
    nullif(disk[1], '') AS disk_device,
    TRY_CAST(nullif(regexp_extract(coalesce(disk[2], ''), '^([0-9]+)%', 1), '') AS INTEGER) AS disk_used_percent
FROM f
