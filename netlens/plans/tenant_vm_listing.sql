-- Current VMs ordered by host descending then uuid, with their rank.
WITH cur AS (
    SELECT uuid, min(trim(name)) AS name, min(host) AS host, min(state) AS state, min(data_address) AS data_address
    FROM instances WHERE poll_ts = (SELECT max(poll_ts) FROM instances) GROUP BY uuid
)
SELECT row_number() OVER (ORDER BY host DESC NULLS LAST, uuid)::INTEGER AS rank, uuid, name, host, state, data_address
FROM cur
