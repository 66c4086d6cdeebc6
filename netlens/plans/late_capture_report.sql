-- Per capture file: rows, rows older than the file's five-minute bucket, greatest lateness and time span.
WITH p AS (
    SELECT capture_file, collectiontime FROM data_packets
    UNION ALL SELECT capture_file, collectiontime FROM control_packets
),
b AS (
    SELECT *, epoch_us(try_strptime(regexp_extract(capture_file, '(\d{8}-\d{4})', 1), '%Y%m%d-%H%M')) AS bucket FROM p
)
SELECT capture_file, count(*) AS rows,
    count(*) FILTER (WHERE collectiontime < bucket) AS late_rows,
    max(bucket - collectiontime) FILTER (WHERE collectiontime < bucket) / 1e6 AS max_lateness_s,
    make_timestamp(min(collectiontime)) AS min_time, make_timestamp(max(collectiontime)) AS max_time
FROM b GROUP BY capture_file
