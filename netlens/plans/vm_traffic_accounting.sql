-- Packets and bytes per hour and VM, by the owner of each address when the packet passed.
WITH listed AS (
    SELECT data_address, poll_ts::TIMESTAMP AS since, uuid, tenantname,
        row_number() OVER (PARTITION BY data_address, poll_ts ORDER BY created DESC, uuid) AS place
    FROM instances WHERE data_address IS NOT NULL
),
packets AS (SELECT DISTINCT * FROM data_packets),
ends AS (
    SELECT collectiontime AS t, src_vm_ip AS address, 1 AS sent, databytes FROM packets
    UNION ALL SELECT collectiontime, dest_vm_ip, 0, databytes FROM packets
)
SELECT date_trunc('hour', make_timestamp(t)) AS hour, uuid, tenantname,
    sum(sent)::BIGINT AS sent_packets, sum(sent * databytes)::BIGINT AS sent_bytes,
    sum(1 - sent)::BIGINT AS received_packets, sum((1 - sent) * databytes)::BIGINT AS received_bytes
FROM ends ASOF LEFT JOIN (SELECT * FROM listed WHERE place = 1) o
    ON ends.address = o.data_address AND make_timestamp(t) >= o.since
GROUP BY ALL
