"""Properties: totals survive first-match tagging, classification keeps every
flow row, and results do not depend on row order or partition count."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F
from netlens.operators import flows as fl
from netlens.operators import inventory as inv
from netlens.operators import tagging as tg
from netlens.sources import config as cfg
from netlens.sources.tables import read_table


def test_first_match_tagging_keeps_packet_and_byte_totals(spark, root):
    packets = read_table(spark, root, "data_packets")
    tagged = tg.tag_app(packets, cfg.app_rules(read_table(spark, root, "config_files")), match="first")
    a = packets.agg(F.count(F.lit(1)), F.sum("databytes")).first()
    b = tagged.agg(F.count(F.lit(1)), F.sum("databytes")).first()
    assert tuple(a) == tuple(b)


def test_summary_independent_of_row_order_and_partitions(spark, root):
    config = read_table(spark, root, "config_files")
    instances = read_table(spark, root, "instances")
    tags = (cfg.tenant_tags(config), inv.vm_tags(instances), cfg.app_rules(config), cfg.app_names(config))
    packets = read_table(spark, root, "data_packets")
    shuffled = packets.repartition(17).orderBy(F.rand(7)).repartition(5)
    a = Counter(tuple(r) for r in fl.summarize_data_flows(packets, *tags).collect())
    b = Counter(tuple(r) for r in fl.summarize_data_flows(shuffled, *tags).collect())
    assert a == b
