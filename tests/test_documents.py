"""Document exports: exact round trip, and lines that do not fit are rejected with a reason."""

from __future__ import annotations

import datetime as dt
import math
import random
import struct
import tempfile

from netlens.sources.documents import from_documents, to_documents
from netlens.sources.schemas import TABLES
from netlens.sources.tables import read_table

from table_checks import data_dir

SCHEMA = "ts timestamp, name string, n bigint, x double, never string"


def bits(rows):
    return sorted(str([struct.pack(">d", v) if isinstance(v, float) and not math.isnan(v) else v for v in r]) for r in rows)


def test_values_survive_the_round_trip(spark):
    draw = random.Random(1)
    doubles = [0.1, -0.0, 5e-324, 1.7976931348623157e308, math.nan, math.inf, -math.inf, 1e22, 123456789012345680.0]
    doubles += [struct.unpack(">d", draw.randbytes(8))[0] for _ in range(300)]
    texts = [None, "", " A b\t", "line\r\nbreak", " \x85\x00\x1f", 'quote " \\ /', "\U0001F642é中", "NaN", "null", "5"]
    whole = [None, 2**63 - 1, -2**63, 2**53 + 1, 0]
    start = dt.datetime(1969, 12, 31, 23, 59, 59, 999999)
    rows = [(start + dt.timedelta(days=i * 97, microseconds=i) if i % 9 else None, texts[i % len(texts)], whole[i % 5], x, None)
            for i, x in enumerate(doubles)]
    table = spark.createDataFrame(rows + rows[:3], SCHEMA)
    folder = tempfile.mkdtemp(prefix="run-export-", dir="/tmp") + "/export"
    to_documents(table).repartition(3).write.text(folder)
    loaded, rejects = from_documents(spark.read.text(folder), table.schema)
    assert loaded.schema == table.schema and rejects.count() == 0
    assert bits(loaded.collect()) == bits(table.collect())


def test_lines_that_do_not_fit_are_rejected(spark):
    # Lines made up for the test.
    good = {'{"_id": 1, "_source": {"n": 5, "x": 7, "other": [1]}}': (None, None, 5, 7.0, None), '{"_source": {}}': (None,) * 5,
            '{"_source": {"ts": "2026-03-02T01:00:00.5+01:00", "name": null}}':
                (dt.datetime(2026, 3, 2, 0, 0, 0, 500000), None, None, None, None)}
    bad = {"{": "not JSON", "[1]": "no _source", '{"n": 5}': "no _source", '{"_source": 3}': "no _source",
           '{"_source": {"name": 5}}': "does not fit: name", '{"_source": {"name": {"a": "b"}}}': "does not fit: name",
           '{"_source": {"ts": "2026-03-02 01:00"}}': "does not fit: ts", '{"_source": {"ts": 1}}': "does not fit: ts",
           '{"_source": {"n": 1.5}}': "a number does not fit", '{"_source": {"n": "5"}}': "a number does not fit",
           '{"_source": {"n": 9223372036854775808}}': "a number does not fit", '{"_source": {"x": "much"}}': "a number does not fit",
           '{"_source": {"x": true, "name": "a"}}': "a number does not fit"}
    lines = spark.createDataFrame([(x,) for x in [*good, *bad, "", "  "]], "value string")
    rows, rejects = from_documents(lines, spark.createDataFrame([], SCHEMA).schema)
    assert {r.value: r.reason for r in rejects.collect()} == bad
    assert sorted(map(str, (tuple(r) for r in rows.collect()))) == sorted(map(str, good.values()))


def test_host_samples_survive(spark):
    samples = read_table(spark, data_dir("sf0.001"), "host_samples")
    loaded, rejects = from_documents(to_documents(samples), TABLES["host_samples"])
    assert rejects.count() == 0 and loaded.exceptAll(samples).count() == 0 and loaded.count() == samples.count()
