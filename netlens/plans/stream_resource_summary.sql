-- The drained stream holds exactly the batch host summary.
SELECT * FROM ({{host_resource_summary}})
