-- The drained stream holds exactly the batch latency summary.
SELECT * FROM ({{underlay_latency_summary}})
