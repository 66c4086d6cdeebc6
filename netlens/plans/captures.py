"""Capture jobs: capture-file ingest, frame decoding, packet filing and lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from netlens.operators import captures as cp
from netlens.operators.boards import top_boards
from netlens.operators import frames as fr
from netlens.sources.tables import read_table


def capture_file_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Typed packets of both planes read by position from capture-file lines."""
    accepted, _ = cp.parse_capture_lines(read_table(spark, root, "capture_lines"), repeated=False)
    return accepted


def capture_file_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Capture-file lines that do not fit their plane's layout, with the reason."""
    _, rejects = cp.parse_capture_lines(read_table(spark, root, "capture_lines"), repeated=False)
    return rejects


def union_captures(spark: SparkSession, root: str) -> DataFrame:
    """Typed data-plane packets plus the data-plane lines parsed from capture files."""
    accepted, _ = cp.parse_capture_lines(read_table(spark, root, "capture_lines"), repeated=False)
    return cp.union_captures(read_table(spark, root, "data_packets"), cp.data_plane_rows(accepted))


def filter_ip_frames(spark: SparkSession, root: str) -> DataFrame:
    return fr.filter_ip_frames(read_table(spark, root, "captured_frames"))


def filter_vxlan_frames(spark: SparkSession, root: str) -> DataFrame:
    return fr.filter_vxlan_frames(read_table(spark, root, "captured_frames"))


def decode_ip_frames(spark: SparkSession, root: str, plane: str = "1") -> DataFrame:
    """Kept IPv4 frames as packet rows of ``plane`` ('0' management, '1' control)."""
    return fr.decode_ip_frames(fr.filter_ip_frames(read_table(spark, root, "captured_frames")), plane)


def decode_vxlan_frames(spark: SparkSession, root: str) -> DataFrame:
    return fr.decode_vxlan_frames(fr.filter_vxlan_frames(read_table(spark, root, "captured_frames")))


def frames_to_packets(spark: SparkSession, root: str) -> DataFrame:
    return fr.frames_to_packets(read_table(spark, root, "captured_frames"))


def packet_buckets(spark: SparkSession, root: str) -> DataFrame:
    """What each (plane, capture box, five-minute bucket) holds."""
    filed = cp.file_by_plane(read_table(spark, root, "data_packets"), read_table(spark, root, "control_packets"))
    return cp.bucket_report(filed)


def late_capture_report(spark: SparkSession, root: str) -> DataFrame:
    return cp.late_capture_report(read_table(spark, root, "data_packets"), read_table(spark, root, "control_packets"))


def packets_to_points(spark: SparkSession, root: str) -> DataFrame:
    return cp.packets_to_points(read_table(spark, root, "data_packets"))


def top_flow_boards(spark: SparkSession, root: str, n: int = 20, window_seconds: int = 60) -> DataFrame:
    """Per minute, the largest flows of every standard traffic, security and virtualisation board."""
    return top_boards(read_table(spark, root, "captured_frames"), n=n, window_seconds=window_seconds)
