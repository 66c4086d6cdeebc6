-- With the tag file unchanged, the stream holds exactly the batch sampled flows.
SELECT * FROM ({{sampled_flow_ingest}})
