-- Host samples and flow-rate records whose metric exceeds its threshold.
WITH cfg AS (SELECT file, line_no, trim(regexp_replace(line, '\r$', '')) AS l FROM config_files),
th AS (
    SELECT trim(string_split(l, ',')[1]) AS metric, TRY_CAST(trim(string_split(l, ',')[2]) AS DOUBLE) AS lim
    FROM cfg WHERE file = 'thresholds.csv' AND l <> ''
      AND line_no > (SELECT min(line_no) FROM cfg WHERE file = 'thresholds.csv' AND l <> '')
),
host AS (
    UNPIVOT (SELECT ts, box AS agent, 'host' AS datasource, load1::DOUBLE AS load1, load5::DOUBLE AS load5,
                    load15::DOUBLE AS load15, system::DOUBLE AS system, "user"::DOUBLE AS "user", steal::DOUBLE AS steal,
                    nice::DOUBLE AS nice, iowait::DOUBLE AS iowait, idle::DOUBLE AS idle,
                    mem_total::DOUBLE AS mem_total, mem_used::DOUBLE AS mem_used, mem_free::DOUBLE AS mem_free,
                    mem_available::DOUBLE AS mem_available, buffers::DOUBLE AS buffers, cached::DOUBLE AS cached,
                    space_total::DOUBLE AS space_total, space_used::DOUBLE AS space_used,
                    space_free::DOUBLE AS space_free, mgmt_bytes_sent::DOUBLE AS mgmt_bytes_sent,
                    mgmt_bytes_recv::DOUBLE AS mgmt_bytes_recv, mgmt_packets_sent::DOUBLE AS mgmt_packets_sent,
                    mgmt_packets_recv::DOUBLE AS mgmt_packets_recv, ctrl_bytes_sent::DOUBLE AS ctrl_bytes_sent,
                    ctrl_bytes_recv::DOUBLE AS ctrl_bytes_recv, ctrl_packets_sent::DOUBLE AS ctrl_packets_sent,
                    ctrl_packets_recv::DOUBLE AS ctrl_packets_recv, data_bytes_sent::DOUBLE AS data_bytes_sent,
                    data_bytes_recv::DOUBLE AS data_bytes_recv, data_packets_sent::DOUBLE AS data_packets_sent,
                    data_packets_recv::DOUBLE AS data_packets_recv
             FROM host_samples)
    ON COLUMNS(* EXCLUDE (ts, agent, datasource)) INTO NAME metric VALUE value
),
rm AS (SELECT DISTINCT msg_id, value FROM telemetry_messages WHERE topic = 'flow-rates'),
rates AS (
    SELECT make_timestamp(TRY_CAST(json_extract_string(value, '$.time') AS BIGINT) * 1000) AS ts,
        json_extract_string(value, '$.agent') AS agent, json_extract_string(value, '$.datasource') AS datasource,
        TRY_CAST(json_extract_string(value, '$.bytes') AS DOUBLE) AS bytes,
        TRY_CAST(json_extract_string(value, '$.frames') AS DOUBLE) AS frames
    FROM rm WHERE json_valid(value) AND json_type(value) = 'OBJECT'
      AND TRY_CAST(json_extract_string(value, '$.time') AS BIGINT) IS NOT NULL
),
all_values AS (
    SELECT ts, metric, value, agent, datasource FROM host
    UNION ALL SELECT ts, 'bps', 8 * bytes, agent, datasource FROM rates
    UNION ALL SELECT ts, 'frames', frames, agent, datasource FROM rates
)
SELECT v.ts, v.metric, t.lim AS threshold, v.value, v.agent, v.datasource
FROM all_values v JOIN th t ON v.metric = t.metric
WHERE t.lim IS NOT NULL AND v.value IS NOT NULL AND v.value > t.lim
