"""Name -> job for every query the package answers (used by tests and tools)."""

from __future__ import annotations

from netlens.plans import flowcentric as fc
from netlens.plans import resources as rp
from netlens.plans import captures as cap
from netlens.plans import messages as msg
from netlens.plans import inventory as pinv
from netlens.plans import analytics as ana
from netlens.plans import reports as rep
from netlens.plans import streams as stm

JOBS = {
    "tenant_traffic_matrix": rep.tenant_traffic_matrix,
    "latency_degradation": rep.latency_degradation,
    "capture_loss_report": rep.capture_loss_report,
    "collector_silence_report": rep.collector_silence_report,
    "host_outage_impact": rep.host_outage_impact,
    "vm_traffic_accounting": rep.vm_traffic_accounting,
    "flow_sessions": rep.flow_sessions,
    "blacklist_reach": rep.blacklist_reach,
    "incident_timeline": rep.incident_timeline,
    "inventory_drift_report": rep.inventory_drift_report,
    "stream_blacklist_alerts": stm.stream_blacklist_alerts,
    "data_plane_flow_summary": fc.data_plane_flow_summary,
    "control_plane_flow_summary": fc.control_plane_flow_summary,
    "packet_projection": fc.packet_projection,
    "inter_arrival": fc.inter_arrival,
    "tag_tenant": fc.tag_tenant,
    "tag_vm": fc.tag_vm,
    "tag_app": fc.tag_app,
    "name_apps": fc.name_apps,
    "tag_control_owner": fc.tag_control_owner,
    "tag_control_app": fc.tag_control_app,
    "distinct_tags": fc.distinct_tags,
    "blacklist_match": fc.blacklist_match,
    "tenant_traffic_report": fc.tenant_traffic_report,
    "host_resource_summary": rp.host_resource_summary,
    "vm_resource_summary": rp.vm_resource_summary,
    "underlay_latency_summary": rp.underlay_latency_summary,
    "enrich_hosts": rp.enrich_hosts,
    "layer_prefix": rp.layer_prefix,
    "time_range_filter": rp.time_range_filter,
    "processing_stamp": rp.processing_stamp,
    "integrate_control_flows": rp.integrate_control_flows,
    "integrate_data_flows": rp.integrate_data_flows,
    "classify_flows": rp.classify_flows,
    "classify_flow_sets": rp.classify_flow_sets,
    "capture_file_ingest": cap.capture_file_ingest,
    "union_captures": cap.union_captures,
    "filter_ip_frames": cap.filter_ip_frames,
    "filter_vxlan_frames": cap.filter_vxlan_frames,
    "decode_ip_frames": cap.decode_ip_frames,
    "decode_vxlan_frames": cap.decode_vxlan_frames,
    "frames_to_packets": cap.frames_to_packets,
    "packet_buckets": cap.packet_buckets,
    "late_capture_report": cap.late_capture_report,
    "packets_to_points": cap.packets_to_points,
    "top_flow_boards": cap.top_flow_boards,
    "metric_point_ingest": msg.metric_point_ingest,
    "type_metrics": msg.type_metrics,
    "host_metric_pivot": msg.host_metric_pivot,
    "vm_metric_pivot": msg.vm_metric_pivot,
    "agent_point_routing": msg.agent_point_routing,
    "sampled_flow_ingest": msg.sampled_flow_ingest,
    "tag_sampled_tenant": msg.tag_sampled_tenant,
    "flow_rates": msg.flow_rates,
    "sampled_frame_size": msg.sampled_frame_size,
    "sampled_flow_publish": msg.sampled_flow_publish,
    "resolve_agents": msg.resolve_agents,
    "traffic_totals": msg.traffic_totals,
    "top_flows": msg.top_flows,
    "top_protocols_with_other": msg.top_protocols_with_other,
    "traffic_trend": msg.traffic_trend,
    "threshold_events": msg.threshold_events,
    "controller_rule_flatten": msg.controller_rule_flatten,
    "controller_stats_flatten": msg.controller_stats_flatten,
    "switch_link_flatten": msg.switch_link_flatten,
    "resolve_switches": msg.resolve_switches,
    "switch_link_components": msg.switch_link_components,
    "tail_flow_log": msg.tail_flow_log,
    "raw_message_archive": stm.raw_message_archive,
    "current_snapshot": pinv.current_snapshot,
    "path_status": pinv.path_status,
    "host_health_update": pinv.host_health_update,
    "bridge_health_update": pinv.bridge_health_update,
    "controller_health": pinv.controller_health,
    "bridge_vlan_map": pinv.bridge_vlan_map,
    "bridge_flow_counters": pinv.bridge_flow_counters,
    "guest_report_normalize": pinv.guest_report_normalize,
    "throughput_graph": pinv.throughput_graph,
    "throughput_test_counts": pinv.throughput_test_counts,
    "instance_inventory": pinv.instance_inventory,
    "instance_state_changes": pinv.instance_state_changes,
    "vm_tag_build": pinv.vm_tag_build,
    "tenant_vlan_map": pinv.tenant_vlan_map,
    "tenant_vm_listing": pinv.tenant_vm_listing,
    "flow_correlation": ana.flow_correlation,
    "correlate_instances": ana.correlate_instances,
    "correlate_host_metrics": ana.correlate_host_metrics,
    "approx_distinct_peers": ana.approx_distinct_peers,
    "approx_latency_quantiles": ana.approx_latency_quantiles,
    "approx_top_talkers": ana.approx_top_talkers,
    "stream_flow_summary": stm.stream_flow_summary,
    "stream_metric_points": stm.stream_metric_points,
    "stream_resource_summary": stm.stream_resource_summary,
    "stream_latency": stm.stream_latency,
    "stream_sampled_flows": stm.stream_sampled_flows,
}
