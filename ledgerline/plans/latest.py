"""The current version of every transaction.

Transactions are re-sent (plain repeats and later corrections) and ids
sometimes arrive in another letter case, so analysis starts from one row per
case-insensitive transaction key: the latest landed version.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.plans.raw import RAW_TRANSACTIONS_CTE
from ledgerline.schema import RAW_COLUMNS

LATEST_COLUMNS = [
    "transaction_key",
    "customer_id",
    "merchant_id",
    "transaction_amount",
    "transaction_timestamp",
    "payment_method",
    "transaction_status",
    "transaction_type",
    "merchant_category",
    "is_fraud",
    "fraud_score",
    "velocity_risk_flag",
    "geolocation_risk_flag",
    "device_risk_flag",
    "payment_method_risk_flag",
    "account_risk_flag",
    "external_blacklist_flag",
    "chargeback_flag",
    "device_id",
    "ip_address",
    "ip_geolocation",
    "customer_location",
    "transaction_count_last_7d",
    "average_transaction_amount_last_7d",
    "received_at",
]


def transaction_key(transaction_id: Column) -> Column:
    """Case-insensitive transaction key: the id trimmed and lower-cased."""
    return F.lower(F.trim(transaction_id))


def numeric_id(text: Column) -> Column:
    """An id sent as text, as bigint: trimmed, leading zeros dropped; NULL stays NULL."""
    return F.trim(text).try_cast("bigint")


def latest_raw_rows(raw: DataFrame, columns: Sequence[str] = RAW_COLUMNS) -> DataFrame:
    """The latest landed raw row per transaction key, with these of its columns.

    Latest means greatest ``received_at`` (a missing arrival time ranks
    lowest), then greatest landing id. Rows without a usable key are dropped.
    The choice is an aggregation (``max_by``), so map-side partial
    aggregation collapses repeats before the shuffle. Name only the columns
    that are needed: all named ones are sorted and shuffled.
    """
    keyed = raw.withColumn("transaction_key", transaction_key(F.col("transaction_id"))).where(
        F.col("transaction_key").isNotNull() & (F.col("transaction_key") != "")
    )
    order = F.struct(
        F.col("received_at").isNotNull().alias("has_ts"),
        F.col("received_at").alias("ts"),
        F.col("id").alias("id"),
    )
    picked = keyed.groupBy("transaction_key").agg(F.max_by(F.struct(*columns), order).alias("row"))
    return picked.select("transaction_key", "row.*")


def latest_transactions(raw: DataFrame, columns: Sequence[str] = LATEST_COLUMNS[1:]) -> DataFrame:
    """One current row per transaction: its key and these columns, with numeric customer and merchant ids."""
    numeric = {"customer_id", "merchant_id"}
    rows = latest_raw_rows(raw, columns)
    return rows.select("transaction_key", *(numeric_id(F.col(c)).alias(c) if c in numeric else c for c in columns))


def _duckdb_numeric_id(column: str) -> str:
    return (
        f"CASE WHEN regexp_full_match(trim({column}), '[+-]?[0-9]+') "
        f"THEN TRY_CAST(trim({column}) AS BIGINT) END"
    )


# Reference SQL (DuckDB): the flatten's CTEs plus ``latest``, one current row
# per case-insensitive transaction key.
LATEST_TRANSACTIONS_CTE = (
    RAW_TRANSACTIONS_CTE.rstrip()
    + ",\nlatest AS (\n  SELECT transaction_key, "
    + _duckdb_numeric_id("customer_id")
    + " AS customer_id, "
    + _duckdb_numeric_id("merchant_id")
    + " AS merchant_id, "
    + ", ".join(LATEST_COLUMNS[3:])
    + "\n  FROM (\n"
    "    SELECT r.*, lower(trim(r.transaction_id)) AS transaction_key,\n"
    "           row_number() OVER (PARTITION BY lower(trim(r.transaction_id))\n"
    "                              ORDER BY r.received_at DESC NULLS LAST, r.id DESC) AS rn\n"
    "    FROM raw_transactions r\n"
    "    WHERE r.transaction_id IS NOT NULL AND lower(trim(r.transaction_id)) <> ''\n"
    "  ) WHERE rn = 1\n)\n"
)

LATEST_TRANSACTIONS_SQL = LATEST_TRANSACTIONS_CTE + "SELECT * FROM latest"
