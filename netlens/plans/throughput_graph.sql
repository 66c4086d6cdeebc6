-- Latest measured link per (source, destination) with its edge length.
WITH t AS (
    SELECT box AS source, subject AS destination, poll_ts, reading AS value, count AS score,
        row_number() OVER (PARTITION BY box, subject ORDER BY poll_ts DESC, reading DESC NULLS LAST, count DESC NULLS LAST) AS rn
    FROM device_polls WHERE kind = 'throughput'
),
ids AS (SELECT boxname, min(boxid) AS boxid FROM boxes GROUP BY boxname)
SELECT t.source, t.destination, s.boxid AS source_id, d.boxid AS destination_id, t.poll_ts, t.value, t.score,
    CASE WHEN t.score <= 20 THEN 80 WHEN t.score <= 40 THEN 120 WHEN t.score <= 60 THEN 160
         WHEN t.score <= 80 THEN 200 ELSE 240 END AS length
FROM t LEFT JOIN ids s ON t.source = s.boxname LEFT JOIN ids d ON t.destination = d.boxname
WHERE t.rn = 1
