-- Latency summary rows stamped with the run's processing time.
SELECT *, TIMESTAMP '2026-03-03 00:00:00' AS processing_time FROM ({{underlay_latency_summary}})
