"""Relational database connectors (JDBC), for serving marts and importing landing.

Reads are split on the surrogate id so every executor reads one id range;
writes go through Spark's JDBC writer, one connection per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    id_column: str = "id",
    partitions: int = 64,
) -> DataFrame:
    """Read a table split into ``partitions`` ranges of ``id_column``.

    The id bounds come from one small query on the database, so the ranges
    cover the whole table however the ids are spread.
    """
    props = dict(properties or {})
    bounds_query = f"(SELECT MIN({id_column}) AS lo, MAX({id_column}) AS hi FROM {table}) bounds"
    bounds = spark.read.jdbc(url, bounds_query, properties=props).first()
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(
        url,
        table,
        column=id_column,
        lowerBound=int(bounds["lo"]),
        upperBound=int(bounds["hi"]) + 1,
        numPartitions=partitions,
        properties=props,
    )


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None, mode: str = "overwrite") -> None:
    """Write a table; ``overwrite`` truncates and reloads, keeping the table definition."""
    props = {"truncate": "true", **(properties or {})}
    df.write.jdbc(url, table, mode=mode, properties=props)


def export_marts(tables: dict[str, DataFrame], url: str, properties: dict[str, str] | None = None) -> None:
    """Write staging and mart tables, dimensions before the fact that refers to them."""
    order = ["stg_transactions", "stg_behavior", "stg_customers", "stg_devices", "stg_merchants",
             "dim_customer", "dim_device", "dim_merchant", "fct_transactions"]
    for name in order:
        if name in tables:
            write_jdbc(tables[name], url, name, properties)


def landing_from_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None) -> DataFrame:
    """The landing table from a database, typed like the Parquet landing table."""
    df = read_jdbc(spark, url, table, properties)
    return df.select(
        F.col("id").cast("bigint"),
        F.col("topic").cast("string"),
        F.col("message").cast("string"),
        F.col("received_at").cast("timestamp_ntz"),
    )
