"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
FIVE_MINUTES_US = 300 * MICROS_PER_SECOND


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bucket_start_us(micros: str | Column, width_us: int = FIVE_MINUTES_US) -> Column:
    """Start (epoch microseconds) of the epoch-aligned half-open bucket holding ``micros``."""
    m = col_(micros)
    return m - F.pmod(m, F.lit(width_us))


def window_start_of_micros(micros: str | Column, width_us: int = FIVE_MINUTES_US) -> Column:
    """Epoch-aligned window start, as a timestamp, of an epoch-microsecond column."""
    return F.timestamp_micros(bucket_start_us(micros, width_us))


def window_start_of_ts(ts: str | Column, seconds: int) -> Column:
    """Epoch-aligned window start of a timestamp column, for windows of ``seconds``."""
    return window_start_of_micros(F.unix_micros(col_(ts)), seconds * MICROS_PER_SECOND)


def hour_of_micros(micros: str | Column) -> Column:
    return window_start_of_micros(micros, 3600 * MICROS_PER_SECOND)


def half_up(x: str | Column, decimals: int) -> Column:
    """Round half away from zero (Spark's ``round`` is HALF_UP)."""
    return F.round(col_(x).cast("double"), decimals)


def trimmed_split(line: str | Column, sep: str = ",") -> Column:
    """Split a CSV line on ``sep`` and trim every field of spaces."""
    return F.transform(F.split(col_(line), sep, -1), lambda f: F.trim(f))


def field(parts: Column, i: int) -> Column:
    """The i-th (0-based) element of an array, null when absent."""
    return F.try_element_at(parts, F.lit(i + 1))


def to_int(c: str | Column) -> Column:
    return col_(c).try_cast("int")


def to_long(c: str | Column) -> Column:
    return col_(c).try_cast("bigint")


def to_double(c: str | Column) -> Column:
    return col_(c).try_cast("double")


def mean_sd_from_moments(n: Column, s: Column, q: Column) -> tuple[Column, Column]:
    """Mean and sample standard deviation from count, sum and sum of squares.

    ``s`` and ``q`` are exact integer (decimal) sums, so the variance
    numerator ``n*q - s*s`` is exact; the deviation of one value is 0.
    """
    nd = n.cast("decimal(38,0)")
    mean = s.cast("double") / n.cast("double")
    num = nd * q.cast("decimal(38,0)") - s.cast("decimal(38,0)") * s.cast("decimal(38,0)")
    var = F.when(n > 1, num.cast("double") / (n.cast("double") * (n - 1).cast("double"))).otherwise(F.lit(0.0))
    sd = F.sqrt(F.greatest(var, F.lit(0.0)))
    return mean, sd


def is_json_object(text: str | Column) -> Column:
    """True when the text is a valid JSON object (``from_json`` alone turns a
    malformed object into a struct of nulls)."""
    return F.json_object_keys(col_(text)).isNotNull()


def is_json_array(text: str | Column) -> Column:
    return F.json_array_length(col_(text)).isNotNull()
