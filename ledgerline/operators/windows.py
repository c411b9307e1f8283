"""Trailing time-range aggregates per key that stay balanced under key skew.

A plain ``Window.partitionBy(key)`` puts every row of a key in one task, so a
customer that sends a large share of all events would be processed by a
single task. Here each key is also split into fixed time buckets. Every row
is a *target* in its own bucket and a *source* in every bucket whose targets
can reach back to it (its own, and the next one when it lies within the
look-back of the boundary). Running totals over the sources of a (key, bucket)
are then read at both edges of a range and subtracted, so the work grows with
the rows and not with the rows per range.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000


def event_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 of a zoneless time, independent of the session zone."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)


def trailing_aggregates(
    df: DataFrame,
    key: str,
    ts: str,
    lookback_micros: int,
    frames: dict[str, tuple[int, int, Callable[[Column], Column]]],
    bucket_micros: int | None = None,
) -> DataFrame:
    """Add one column per frame: a count or sum over the key's rows in a time range.

    ``frames`` maps an output column to ``(start, end, agg)``: the range in
    microseconds relative to the row's own time (as in ``rangeBetween``,
    both ends inclusive, each within ``lookback_micros`` before the row),
    and a function that turns "the source value or NULL" into an aggregate,
    e.g. ``lambda is_source: F.count(is_source)``. The function receives a
    Column that is non-NULL only on source rows, must ignore NULLs and must be
    additive and exact (counts, sums of integers or decimals). A sum over a
    range without values is 0 or NULL; count the values to tell them apart.
    """
    bucket = bucket_micros or lookback_micros
    if bucket < lookback_micros:
        raise ValueError("buckets must be at least as long as the look-back")
    base = df.withColumn("_t", event_micros(F.col(ts))).withColumn("_b", F.floor(F.col("_t") / bucket))
    targets = base.withColumn("_source", F.lit(False))
    reaches_next = F.col("_t") + lookback_micros >= (F.col("_b") + 1) * bucket
    sources = (
        base.withColumn(
            "_b",
            F.explode(F.when(reaches_next, F.array(F.col("_b"), F.col("_b") + 1)).otherwise(F.array(F.col("_b")))),
        )
        .withColumn("_source", F.lit(True))
    )
    both = targets.unionByName(sources)
    ordered = Window.partitionBy(key, "_b").orderBy("_t")
    out = both
    for name, (start, end, agg) in frames.items():
        total = agg(F.when(F.col("_source"), F.lit(1)))
        until_end = total.over(ordered.rangeBetween(Window.unboundedPreceding, end))
        before_start = total.over(ordered.rangeBetween(Window.unboundedPreceding, start - 1))
        out = out.withColumn(name, until_end - F.coalesce(before_start, F.lit(0)))
    return out.where(~F.col("_source")).drop("_t", "_b", "_source")


def trailing_sum(value: str) -> Callable[[Column], Column]:
    """Aggregate for :func:`trailing_aggregates`: exact sum of ``value`` over source rows."""
    return lambda is_source: F.sum(F.when(is_source.isNotNull(), F.col(value)))


def trailing_count(value: str) -> Callable[[Column], Column]:
    """Aggregate for :func:`trailing_aggregates`: non-NULL ``value`` count over source rows."""
    return lambda is_source: F.count(F.when(is_source.isNotNull(), F.col(value)))
