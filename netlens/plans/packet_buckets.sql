-- Packets of both planes per plane, capture box and five-minute bucket.
WITH p AS (
    SELECT 'data' AS plane, measurementboxname, collectiontime, databytes FROM data_packets
    UNION ALL
    SELECT CASE net_plane WHEN '0' THEN 'management' WHEN '1' THEN 'control' ELSE net_plane END,
        measurementboxname, collectiontime, databytes FROM control_packets
)
SELECT plane, measurementboxname,
    make_timestamp(collectiontime - (((collectiontime % 300000000) + 300000000) % 300000000)) AS bucket_start,
    count(*) AS packets, sum(databytes)::BIGINT AS bytes, min(collectiontime) AS first_time,
    max(collectiontime) AS last_time
FROM p GROUP BY ALL
