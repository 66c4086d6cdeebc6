"""Operators whose results must not depend on how rows are spread over partitions."""

from netlens.operators.components import connected_components


def test_long_chain_is_one_component(spark):
    edges = [(i * 5 % 301, (i + 1) * 5 % 301) for i in range(300)] + [(1000, 1001), (2000, 2000), (None, 5)]
    found = connected_components(spark.createDataFrame(edges, "src long, dst long"))
    sizes = {r.component: r["count"] for r in found.groupBy("component").count().collect()}
    assert sizes == {0: 301, 1000: 2, 2000: 1}
    assert connected_components(spark.createDataFrame([], "src long, dst long")).count() == 0
