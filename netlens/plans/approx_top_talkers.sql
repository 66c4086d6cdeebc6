-- Per hour, the twenty source VM addresses that sent the most bytes (exact sums; ties by address).
WITH s AS (
    SELECT make_timestamp(collectiontime - (((collectiontime % 3600000000) + 3600000000) % 3600000000)) AS hour,
        src_vm_ip, sum(databytes)::BIGINT AS bytes
    FROM data_packets GROUP BY ALL
)
SELECT hour, rank::INTEGER AS rank, src_vm_ip, bytes FROM (
    SELECT *, row_number() OVER (PARTITION BY hour ORDER BY bytes DESC, src_vm_ip) AS rank FROM s) WHERE rank <= 20
