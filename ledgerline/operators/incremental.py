"""Incremental-load building blocks: marks, latest row per key, upserts, inserts.

All of them are pure functions from DataFrames to a DataFrame; writing the
result is the caller's job. They are built from aggregations and equi-joins
only, so Catalyst plans them and adaptive execution sizes their shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.casts import timestamp_literal

FLOOR = "1900-01-01 00:00:00"


def high_water_mark(target: DataFrame, ts: str = "received_at") -> Column:
    """Greatest ``ts`` of the target as a scalar subquery (NULL when empty)."""
    return target.select(F.max(ts)).scalar()


def after_high_water(source: DataFrame, target: DataFrame, ts: str = "received_at") -> DataFrame:
    """Rows strictly newer than the target's mark; an empty target passes nothing."""
    return source.where(F.col(ts) > high_water_mark(target, ts))


def after_high_water_or_floor(
    source: DataFrame, target: DataFrame | None, ts: str = "received_at", floor: str = FLOOR
) -> DataFrame:
    """Rows strictly newer than the target's mark, or than ``floor`` when it has none.

    A NULL ``ts`` never passes.
    """
    if target is None:
        return source.where(F.col(ts) > timestamp_literal(floor))
    mark = F.coalesce(high_water_mark(target, ts), timestamp_literal(floor))
    return source.where(F.col(ts) > mark)


def recency_order(ts: str = "received_at", tiebreak: str = "id") -> Column:
    """Sort key of "latest": a NULL arrival counts as latest, then time, then id."""
    return F.struct(
        F.col(ts).isNull().alias("ts_missing"),
        F.col(ts).alias("ts"),
        F.col(tiebreak).alias("tiebreak"),
    )


def latest_per_key(
    df: DataFrame, key: str, columns: list[str], ts: str = "received_at", tiebreak: str = "id"
) -> DataFrame:
    """The whole latest row per key; NULL keys form one group.

    Written as an aggregation (``max_by`` over a recency struct) rather than a
    ranking window: the partial aggregate collapses each key inside every map
    task before the shuffle, so a key that holds a large share of the rows
    never lands whole in one task.
    """
    rest = [c for c in columns if c != key]
    picked = df.groupBy(key).agg(
        F.max_by(F.struct(*[F.col(c) for c in rest]), recency_order(ts, tiebreak)).alias("latest")
    )
    return picked.select(F.col(key), *[F.col(f"latest.{c}").alias(c) for c in rest]).select(*columns)


def upsert(target: DataFrame, delta: DataFrame, key: str) -> DataFrame:
    """Merge on ``key``: delta rows replace target rows with the same key, others are added.

    Nothing is deleted and NULL keys never match, so a NULL-key target row
    survives next to a NULL-key delta row. Repeats inside the delta are kept.
    """
    keys = delta.select(key).where(F.col(key).isNotNull()).distinct()
    kept = target.join(keys, on=key, how="left_anti")
    return kept.unionByName(delta.select(*target.columns))


def unseen_keys(source: DataFrame, target: DataFrame, key: str, null_aware: bool = False) -> DataFrame:
    """Source rows whose key is not yet in the target (anti join).

    By default NULL source keys are skipped and NULL target keys block nothing.
    With ``null_aware`` the result follows SQL ``NOT IN``: an empty target
    passes every row, NULL keys included, and a target holding a NULL key
    passes nothing.
    """
    target_keys = target.select(key).where(F.col(key).isNotNull()).distinct()
    if not null_aware:
        return source.where(F.col(key).isNotNull()).join(target_keys, on=key, how="left_anti")
    stats = target.select(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col(key).isNull(), 1)).alias("nulls")
    )
    target_rows = stats.select("n").scalar()
    target_nulls = stats.select("nulls").scalar()
    candidates = source.join(target_keys, on=key, how="left_anti")
    return candidates.where((target_rows == 0) | ((target_nulls == 0) & F.col(key).isNotNull()))


def insert_new(target: DataFrame, source: DataFrame, key: str, null_aware: bool = False) -> DataFrame:
    """Insert-only load: the target unchanged plus source rows with unseen keys."""
    return target.unionByName(unseen_keys(source, target, key, null_aware).select(*target.columns))


def changed_rows(
    new: DataFrame,
    old: DataFrame,
    key: str,
    tracked: list[str],
    null_safe: bool = False,
) -> DataFrame:
    """Incoming rows whose key is new or whose tracked attributes differ from a stored row.

    One output row per (new row, differing stored row), or one per new row
    whose key is not stored. By default a comparison involving NULL is never
    a difference; ``null_safe`` treats NULL as a value.
    """
    n = new.alias("n")
    e = old.select(key, *tracked).alias("e")
    paired = n.join(e, F.col(f"n.{key}") == F.col(f"e.{key}"), "left")
    differs = None
    for c in tracked:
        if null_safe:
            d = ~F.col(f"n.{c}").eqNullSafe(F.col(f"e.{c}"))
        else:
            d = F.coalesce(F.col(f"n.{c}") != F.col(f"e.{c}"), F.lit(False))
        differs = d if differs is None else differs | d
    return paired.where(F.col(f"e.{key}").isNull() | differs).select("n.*")


def stamp_audit(df: DataFrame, load_time: Column) -> DataFrame:
    """Add the dimension audit columns: when the row was written, and current."""
    return df.withColumns({"load_date": load_time, "current_flag": F.lit(True)})


def require_rows(df: DataFrame, what: str = "landing table") -> int:
    """Data-quality gate: count every row and fail when there are none."""
    n = df.select(F.count(F.lit(1))).first()[0]
    if n == 0:
        raise RuntimeError(f"{what} holds no rows; refusing to refresh")
    return n
