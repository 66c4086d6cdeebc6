-- The drained stream holds exactly the batch flow statistics.
SELECT * FROM ({{data_plane_flow_summary}})
