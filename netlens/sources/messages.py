"""Message-bus records: one topic at a time, each message id once.

Redelivered messages repeat their ``msg_id`` with an identical row, so a
topic is de-duplicated on ``msg_id`` (one hash shuffle, reused by any later
per-message grouping).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netlens.functions.columns import is_json_object

# Fields of a flow-rate record and their types; every field is read as text
# first, since numbers may arrive as JSON strings.
FLOW_RATE_FIELDS = {
    "agent": "string", "datasource": "string", "ipsource": "string", "ipdestination": "string",
    "ipprotocol": "int", "vlan": "int", "stack": "string", "time": "bigint", "tcpdestinationport": "int",
    "udpdestinationport": "int", "bytes": "double", "frames": "double", "direction": "string",
}
FLOW_RATE_DDL = ", ".join(f"{k} string" for k in FLOW_RATE_FIELDS)


def topic(messages: DataFrame, name: str) -> DataFrame:
    return messages.filter(F.col("topic") == name).dropDuplicates(["msg_id"])


def flow_rate_records(messages: DataFrame) -> DataFrame:
    """Parsed ``flow-rates`` records (unparseable ones dropped) with ``ts`` and ``dport``."""
    m = topic(messages, "flow-rates").filter(is_json_object(F.col("value")))
    r = m.select("msg_id", "arrival_ts", F.from_json("value", FLOW_RATE_DDL).alias("r"))
    typed = [F.col(f"r.{k}").try_cast(t).alias(k) for k, t in FLOW_RATE_FIELDS.items()]
    r = r.filter(F.col("r").isNotNull()).select("msg_id", "arrival_ts", *typed).filter(F.col("time").isNotNull())
    return r.withColumn("ts", F.timestamp_millis("time")).withColumn(
        "dport", F.coalesce("tcpdestinationport", "udpdestinationport")
    )
