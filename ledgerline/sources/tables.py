"""Readers for the input tables: the landing table, the topic export and run logs.

Input folders hold one Parquet table per name (``<folder>/<name>.parquet``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.casts import timestamp_literal
from ledgerline.schema import LANDING_COLUMNS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_landing(spark: SparkSession, *paths: str) -> DataFrame:
    """The landing table, possibly spread over several folders (base plus appends)."""
    frames = [
        spark.read.parquet(p).select(
            F.col("id").cast("bigint"),
            F.col("topic").cast("string"),
            F.col("message").cast("string"),
            F.col("received_at").cast("timestamp_ntz"),
        )
        for p in paths
    ]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out.select(*LANDING_COLUMNS)


def visible_at(landing: DataFrame, started_at: str | None) -> DataFrame:
    """Landing rows a refresh started at ``started_at`` sees.

    A row is visible when it arrived at or before the start, or carries no
    arrival time at all. ``None`` means everything.
    """
    if started_at is None:
        return landing
    start = timestamp_literal(started_at)
    return landing.where(F.col("received_at").isNull() | (F.col("received_at") <= start))


def read_refresh_runs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "refresh_runs")
