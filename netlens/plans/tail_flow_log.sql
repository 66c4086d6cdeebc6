-- The ten newest flow-rate messages, oldest first.
WITH m AS (SELECT DISTINCT msg_id, arrival_ts, value FROM telemetry_messages WHERE topic = 'flow-rates'),
newest AS (SELECT * FROM m ORDER BY msg_id DESC LIMIT 10)
SELECT row_number() OVER (ORDER BY msg_id)::INTEGER AS seq, msg_id, arrival_ts, value FROM newest
