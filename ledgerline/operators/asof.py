"""Totals of everything before a moment, for keys of any size.

Each row asks for the events of its key that lie strictly before it, over the
whole history. A window over a key would put all rows of a busy customer into
one task. So time is also cut into stretches: a stretch begins with the totals
of all earlier ones, as one more event, and adds up only its own.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000


def totals_before(
    df: DataFrame,
    key: str,
    at: Column,
    events: list[tuple[Column, dict[str, Column]]],
    combine: dict[str, Callable[[Column], Column]],
    stretch_micros: int = MICROS_PER_HOUR,
) -> DataFrame:
    """Every row of ``df`` with the totals of the key's events strictly before its ``at``.

    Each row is also the source of events: ``events`` gives for each kind the
    time (NULL: no such event) and the values it brings. So a row can count for
    one total when it happened and for another when it became known. Times are
    microseconds. ``combine`` names every total and how values, and totals of
    values, are put together, such as ``F.sum`` or ``F.max``; without events
    a total is NULL. ``df`` is read twice.
    """
    def entry(time: Column, row: Column, values: dict[str, Column]) -> Column:
        return F.struct(time.alias("_t"), row.alias("_row"), *(values.get(name, F.lit(None)).alias(name) for name in combine))

    row = F.struct(*(F.col(c) for c in df.columns))
    none = F.when(F.lit(False), row)
    entries = df.select(F.col(key).alias("_key"), F.inline(F.array(entry(at, row, {}), *(entry(time, none, values) for time, values in events))))
    entries = entries.where("_t is not null").withColumn("_stretch", F.floor(F.col("_t") / stretch_micros))

    per_stretch = entries.groupBy("_key", "_stretch").agg(*(put(name).alias(name) for name, put in combine.items()))
    earlier = Window.partitionBy("_key").orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_stretch.select("_key", "_stretch", *(put(name).over(earlier).alias(name) for name, put in combine.items()))
    carried = carried.withColumns({"_t": F.col("_stretch") * stretch_micros - 1, "_row": F.lit(None)})

    before = Window.partitionBy("_key", "_stretch").orderBy("_t").rangeBetween(Window.unboundedPreceding, -1)
    every = entries.unionByName(carried)
    return every.select("_row", *(put(name).over(before).alias(name) for name, put in combine.items())).where("_row is not null").select("_row.*", *combine)
