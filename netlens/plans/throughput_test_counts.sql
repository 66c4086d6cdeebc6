-- Distinct throughput measurements per source box and UTC day.
SELECT box, CAST(poll_ts AS DATE) AS day, count(*) AS tests
FROM (SELECT DISTINCT * FROM device_polls WHERE kind = 'throughput') GROUP BY ALL
