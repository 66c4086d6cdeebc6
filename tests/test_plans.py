"""Plan shape: no Python evaluation, no nested loops on the flagship path,
pushdown and pruning reach the scan."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from netlens.plans.registry import JOBS
from netlens.plans.reports import capture_loss_report
from netlens.sources.captures import read_capture_files, read_config_folder
from netlens.sources.config import tenant_tags
from netlens.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plan_has_no_python_or_nested_loop(spark, root):
    plan = _plan(JOBS["data_plane_flow_summary"](spark, root))
    for bad in ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan


def test_projection_and_filter_reach_the_scan(spark, root):
    df = read_table(spark, root, "data_packets").filter(F.col("vlan") == 101).select("src_vm_ip", "databytes")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(vlan), EqualTo(vlan,101)]" in plan
    assert "ReadSchema: struct<src_vm_ip:string,vlan:int,databytes:int>" in plan


def test_capture_and_tag_folders(spark):
    # Made-up capture and tag files, written here for the test.
    folder = tempfile.mkdtemp(prefix="run-cap-", dir="/tmp")
    os.makedirs(f"{folder}/data-plane/box-1")
    with open(f"{folder}/data-plane/box-1/20260302-0000.csv", "w") as f:
        f.write("1772410317021403,box-1,172.16.0.1,4,172.18.0.1,172.18.0.2,54948,4789,10.1.0.35,10.1.0.25,"
                "43999,3306,4101,101,17,0,886\nshort,row\n")
    packets, rejects = read_capture_files(spark, folder)
    assert packets.count() == 1 and [r.line_no for r in rejects.collect()] == [2]
    tags = tempfile.mkdtemp(prefix="run-tags-", dir="/tmp")
    with open(f"{tags}/tenant_tags.csv", "w") as f:
        f.write("100,t1,astra,192.168.0.0/24\nx,t2,bad,10.0.0.0/8\n")
    assert [r.tenantname for r in tenant_tags(read_config_folder(spark, tags)).collect()] == ["astra"]


def test_packets_and_lines_stay_where_they_are_read(spark, root):
    for name in ("tag_app", "capture_file_ingest"):
        plan = _plan(JOBS[name](spark, root))
        moved = [x for x in plan.splitlines() if "Exchange hashpartitioning" in x and "protocolid" not in x]
        assert not moved and "NestedLoop" not in plan, name  # only the application rules are grouped


def test_gaps_need_one_scan_and_one_shuffle(spark, root):
    plan = _plan(JOBS["inter_arrival"](spark, root))
    assert plan.count("Exchange hashpartitioning") == 1 and plan.count("FileScan") == 1


def test_quiet_sources_need_no_full_registers(spark, root):
    plan = _plan(JOBS["approx_distinct_peers"](spark, root))
    assert "hll_sketch_agg" in plan and "approx_count_distinct" not in plan


def test_copies_of_packets_are_found_by_narrow_rows(spark, root):
    moved = [x for x in _plan(capture_loss_report(spark, root)).splitlines() if "Exchange hashpartitioning" in x]
    assert moved and not any("tcp_window_size" in x for x in moved)


def test_a_bucket_of_a_stream_has_few_files(spark):
    from netlens.streaming.runs import StreamOutput
    from netlens.streaming.windows import WindowStream

    out = StreamOutput(tempfile.mkdtemp(prefix="run-stream-", dir="/tmp"))
    rows = spark.range(0, 4000, 1, 16).select((F.col("id") % 5 * 300_000_000).alias("t"), F.col("id").alias("n"))
    job = WindowStream(spark, out, rows.schema, F.col("t"), lambda found: found.select(F.timestamp_micros("t").alias("window_start"), "n"))
    job.process(rows, 0)
    job.drain()
    for folder in (out.side("staged"), out.result):
        assert sum(f.endswith(".parquet") for _, _, names in os.walk(folder) for f in names) == 5
    assert spark.read.parquet(out.result).count() == 4000
