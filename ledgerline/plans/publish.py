"""Publishing staged transactions as JSON messages for a downstream topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.schema import STG_TRANSACTIONS_COLUMNS

# Timestamps are written with microseconds, ISO-8601 with a 'T'.
JSON_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "ignoreNullFields": "false",
}


def encode_json(columns: list[str]) -> F.Column:
    """One JSON object per row: NULLs as JSON null, decimals as numbers, exact strings."""
    return F.to_json(F.struct(*[F.col(c) for c in columns]), JSON_OPTIONS)


def transactions_as_json(stg_transactions: DataFrame) -> DataFrame:
    """Unkeyed records (``key`` NULL) whose value is the staged row as a JSON object."""
    return stg_transactions.select(
        F.lit(None).cast("binary").alias("key"), encode_json(STG_TRANSACTIONS_COLUMNS).alias("value")
    )


def changes_as_json(changes: DataFrame) -> DataFrame:
    """Records keyed by customer id, so that a compacted topic keeps each customer's latest summary."""
    return changes.select(F.col("customer_id").cast("string").cast("binary").alias("key"), encode_json(changes.columns).alias("value"))


def write_records(records: DataFrame, folder: str) -> None:
    """Write outgoing records to a folder (a topic export with key and value)."""
    records.write.mode("errorifexists").parquet(folder)


def publish_to_topic(records: DataFrame, servers: str, topic: str) -> None:
    """Send outgoing records to a Kafka topic (needs the Kafka connector on the classpath)."""
    (
        records.select("key", "value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .save()
    )
