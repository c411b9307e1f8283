"""The staging layer: column subsets of the raw table, kept current incrementally.

Each model has a full build (from the whole raw table) and an incremental
step ``(raw, previous) -> next``: rows that arrived after the previous
version's high-water mark are merged on the model's key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerline.operators.incremental import after_high_water_or_floor, latest_per_key, upsert
from ledgerline.schema import (
    MERCHANT_COLUMNS,
    STG_BEHAVIOR_COLUMNS,
    STG_CUSTOMERS_COLUMNS,
    STG_DEVICES_COLUMNS,
    STG_TRANSACTIONS_COLUMNS,
)


def stg_transactions_full(raw: DataFrame) -> DataFrame:
    """Transaction and risk columns of every raw row; repeats and NULL ids kept."""
    return raw.select(*STG_TRANSACTIONS_COLUMNS)


def stg_behavior_full(raw: DataFrame) -> DataFrame:
    """Behaviour signals per raw row, as the sender reported them."""
    return raw.select(*STG_BEHAVIOR_COLUMNS)


def stg_customers_full(raw: DataFrame) -> DataFrame:
    """Latest-arrived profile per exact customer id text (NULL is one key)."""
    return latest_per_key(raw, "customer_id", STG_CUSTOMERS_COLUMNS)


def stg_devices_full(raw: DataFrame) -> DataFrame:
    """Latest-arrived device and network attributes per exact device id text."""
    return latest_per_key(raw, "device_id", STG_DEVICES_COLUMNS)


def stg_merchants(stg_transactions: DataFrame) -> DataFrame:
    """Every distinct (merchant id, category) pair; NULL is a value."""
    return stg_transactions.select(*MERCHANT_COLUMNS).distinct()


def new_arrivals(raw: DataFrame, previous: DataFrame | None) -> DataFrame:
    """Raw rows past the previous version's mark (1900-01-01 when it has none)."""
    return after_high_water_or_floor(raw, previous)


def stg_transactions_step(previous: DataFrame, batch: DataFrame) -> DataFrame:
    return upsert(previous, batch.select(*STG_TRANSACTIONS_COLUMNS), "transaction_id")


def stg_behavior_step(previous: DataFrame, batch: DataFrame) -> DataFrame:
    return upsert(previous, batch.select(*STG_BEHAVIOR_COLUMNS), "transaction_id")


def stg_customers_step(previous: DataFrame, batch: DataFrame) -> DataFrame:
    """Reduce the batch to the latest profile per customer id, then merge it."""
    return upsert(previous, latest_per_key(batch, "customer_id", STG_CUSTOMERS_COLUMNS), "customer_id")


def stg_devices_step(previous: DataFrame, batch: DataFrame) -> DataFrame:
    return upsert(previous, latest_per_key(batch, "device_id", STG_DEVICES_COLUMNS), "device_id")


def stg_transactions_incremental(raw: DataFrame, previous: DataFrame) -> DataFrame:
    return stg_transactions_step(previous, new_arrivals(raw, previous))


def stg_behavior_incremental(raw: DataFrame, previous: DataFrame) -> DataFrame:
    return stg_behavior_step(previous, new_arrivals(raw, previous))


def stg_customers_incremental(raw: DataFrame, previous: DataFrame) -> DataFrame:
    return stg_customers_step(previous, new_arrivals(raw, previous))


def stg_devices_incremental(raw: DataFrame, previous: DataFrame) -> DataFrame:
    return stg_devices_step(previous, new_arrivals(raw, previous))


# Merge key of each incrementally merged staging table.
MERGE_KEYS = {
    "stg_transactions": "transaction_id",
    "stg_behavior": "transaction_id",
    "stg_customers": "customer_id",
    "stg_devices": "device_id",
}


def merge_delta(name: str, batch: DataFrame) -> DataFrame:
    """The rows a batch merges into a staging table: latest per key where the model keeps one."""
    if name == "stg_customers":
        return latest_per_key(batch, "customer_id", STG_CUSTOMERS_COLUMNS)
    if name == "stg_devices":
        return latest_per_key(batch, "device_id", STG_DEVICES_COLUMNS)
    columns = STG_TRANSACTIONS_COLUMNS if name == "stg_transactions" else STG_BEHAVIOR_COLUMNS
    return batch.select(*columns)


FULL_BUILDERS = {
    "stg_transactions": stg_transactions_full,
    "stg_behavior": stg_behavior_full,
    "stg_customers": stg_customers_full,
    "stg_devices": stg_devices_full,
}

STEP_BUILDERS = {
    "stg_transactions": stg_transactions_step,
    "stg_behavior": stg_behavior_step,
    "stg_customers": stg_customers_step,
    "stg_devices": stg_devices_step,
}

