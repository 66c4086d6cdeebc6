-- Every distinct message with its UTC arrival date.
SELECT DISTINCT msg_id, topic, msg_key, arrival_ts, value, CAST(arrival_ts AS DATE) AS arrival_date
FROM telemetry_messages
