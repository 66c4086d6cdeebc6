"""Declared schemas of every input table.  Nothing is ever inferred."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(spec: str) -> StructType:
    kinds = {
        "string": StringType(),
        "int": IntegerType(),
        "bigint": LongType(),
        "double": DoubleType(),
        "boolean": BooleanType(),
        "timestamp": TimestampType(),
        "binary": BinaryType(),
    }
    fields = []
    for part in spec.split(","):
        name, kind = part.split()
        fields.append(StructField(name, kinds[kind], True))
    return StructType(fields)


# Data-plane packet fields in capture-file order.
DATA_PACKET_FIELDS = (
    "collectiontime bigint, measurementboxname string, measurementboxip string, ipversion int, "
    "src_host string, dest_host string, src_host_port int, dest_host_port int, src_vm_ip string, "
    "dest_vm_ip string, src_vm_port int, dest_vm_port int, vni int, vlan int, protocol int, "
    "tcp_window_size int, databytes int"
)
# Control- and management-plane packet fields in capture-file order.
CONTROL_PACKET_FIELDS = (
    "collectiontime bigint, net_plane string, measurementboxname string, measurementboxip string, "
    "ipversion int, src_host string, dest_host string, src_host_port int, dest_host_port int, "
    "protocol int, tcp_window_size int, databytes int"
)

_METRICS = (
    "load1 double, load5 double, load15 double, system double, user double, steal double, nice double, "
    "iowait double, idle double, mem_total bigint, mem_used bigint, mem_free bigint, mem_available bigint, "
    "buffers bigint, cached bigint, space_total bigint, space_used bigint, space_free bigint, device_name string"
)

TABLES: dict[str, StructType] = {
    "data_packets": _schema(DATA_PACKET_FIELDS + ", capture_file string"),
    "control_packets": _schema(CONTROL_PACKET_FIELDS + ", capture_file string"),
    "capture_lines": _schema("capture_file string, line_no int, line string"),
    "captured_frames": _schema(
        "collectiontime bigint, measurementboxname string, measurementboxip string, frame binary"
    ),
    "telemetry_messages": _schema(
        "msg_id bigint, topic string, msg_key string, arrival_ts timestamp, value string"
    ),
    "host_samples": _schema(
        "ts timestamp, box string, " + _METRICS + ", "
        + ", ".join(
            f"{p}_interface string, {p}_bytes_sent bigint, {p}_bytes_recv bigint, "
            f"{p}_packets_sent bigint, {p}_packets_recv bigint"
            for p in ("mgmt", "ctrl", "data")
        )
    ),
    "vm_samples": _schema(
        "ts timestamp, vmid string, " + _METRICS + ", "
        + ", ".join(
            f"{p}_bytes_sent bigint, {p}_bytes_recv bigint, {p}_packets_sent bigint, {p}_packets_recv bigint"
            for p in ("control", "data")
        )
    ),
    "latency_probes": _schema("probe_time string, source string, destination string, latency double"),
    "device_polls": _schema(
        "poll_ts timestamp, box string, kind string, subject string, output string, ok boolean, "
        "count int, reading double"
    ),
    "instances": _schema(
        "poll_ts timestamp, uuid string, name string, ostenantid string, tenantname string, vlanid string, "
        "host string, state string, power_state string, data_address string, control_address string, "
        "created timestamp, launched_at timestamp, kvm_instance_name string"
    ),
    "boxes": _schema(
        "boxid string, boxname string, boxtype string, type string, site string, management_ip string, "
        "management_ip_status string, control_ip string, control_ip_status string, data_ip string, "
        "data_ip_status string, nic_management string, nic_control string, nic_data string, datapath_id string"
    ),
    "config_files": _schema("file string, line_no int, line string"),
}

DATA_PACKET_SCHEMA = _schema(DATA_PACKET_FIELDS)
CONTROL_PACKET_SCHEMA = _schema(CONTROL_PACKET_FIELDS)


def field_names(spec: str) -> list[str]:
    return [p.split()[0] for p in spec.split(",")]
