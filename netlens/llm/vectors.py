"""Integer vectors from an embedding column, for exact arithmetic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What a component is multiplied by before it is rounded down.
SCALE = 256


def integer_vectors(rows: DataFrame, column: str = "embedding", size: int | None = None) -> DataFrame:
    """``rows`` with ``components``, the rounded-down multiples of the vector's components.

    Rows without a vector, with a null or non-finite component or, where ``size`` is given, of another
    length are left out.
    """
    infinite = F.lit(float("inf"))
    whole = ~F.exists(column, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == infinite))
    if size is not None:
        whole &= F.size(column) == size
    scaled = F.transform(column, lambda x: F.floor(x.cast("double") * SCALE))
    return rows.filter(F.col(column).isNotNull() & whole).withColumn("components", scaled)
