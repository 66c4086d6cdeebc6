-- Names that only telemetry or only the inventory knows, per kind.
WITH messages AS (
    SELECT json_extract_string(value, '$[0].tags.BoxID') AS box FROM telemetry_messages
    WHERE topic = 'box-metrics' AND json_valid(value) AND json_type(value) = 'ARRAY'
),
seen AS (
    SELECT 'box' AS kind, measurementboxname AS name FROM data_packets
    UNION SELECT 'box', measurementboxname FROM control_packets
    UNION SELECT 'box', box FROM host_samples
    UNION SELECT 'box', source FROM latency_probes
    UNION SELECT 'box', destination FROM latency_probes
    UNION SELECT 'box', box FROM messages
    UNION SELECT 'vm', vmid FROM vm_samples
    UNION SELECT 'address', src_vm_ip FROM data_packets
    UNION SELECT 'address', dest_vm_ip FROM data_packets
    UNION SELECT 'vlan', vlan::VARCHAR FROM data_packets
    UNION SELECT 'switch', node FROM ({{resolve_switches}})
),
registered AS (
    SELECT 'box' AS kind, boxname AS name FROM boxes
    UNION SELECT 'vm', name FROM instances
    UNION SELECT 'address', data_address FROM instances
    UNION SELECT 'vlan', TRY_CAST(trim(string_split(trim(regexp_replace(line, '\r$', '')), ',')[1]) AS INTEGER)::VARCHAR
          FROM config_files WHERE file = 'tenant_tags.csv'
    UNION SELECT 'switch', datapath_id FROM boxes
),
s AS (SELECT DISTINCT kind, trim(name) AS name FROM seen WHERE trim(name) <> ''),
r AS (SELECT DISTINCT kind, trim(name) AS name FROM registered WHERE trim(name) <> '')
SELECT *, 'unregistered' AS problem FROM (FROM s EXCEPT FROM r)
UNION ALL SELECT *, 'unseen' FROM (FROM r EXCEPT FROM s)
