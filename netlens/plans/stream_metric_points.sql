-- The stream holds exactly the batch typed points, each message once.
SELECT * FROM ({{metric_point_ingest}})
