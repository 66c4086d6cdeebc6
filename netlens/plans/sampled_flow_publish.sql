-- Paired rates per ten-second tick, agent and flow key, with the agent's box name and envelope.
WITH p AS ({{sampled_frame_size}}),
names AS (SELECT data_ip, arg_min(boxname, boxid) AS boxname FROM boxes WHERE data_ip IS NOT NULL GROUP BY data_ip)
SELECT p.tick_start,
    CASE p.ipprotocol WHEN 6 THEN 'TCPFlowDetail' WHEN 17 THEN 'UDPFlowDetail' WHEN 1 THEN 'ICMPFlowDetail' END AS envelope,
    p.agent, coalesce(n.boxname, p.agent) AS agent_name,
    concat_ws(',', coalesce(p.vlan::VARCHAR, ''), coalesce(p.ipsource, ''), coalesce(p.ipdestination, ''),
              coalesce(p.ipprotocol::VARCHAR, ''), coalesce(p.dport::VARCHAR, '')) AS flow_key,
    p.bytes, p.frames, p.frame_size
FROM p LEFT JOIN names n ON p.agent = n.data_ip
