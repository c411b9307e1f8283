"""Dimension-key lookups for the transaction fact.

Both are left outer equi-joins: a transaction with no dimension row keeps a
NULL key, and a key held by several dimension rows yields one row each.
No join strategy is forced; adaptive execution broadcasts a side only when
its measured size is under the broadcast threshold and splits skewed
partitions (a customer sending a large share of all events) otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.casts import as_text


def lookup_customer(txn: DataFrame, dim_customer: DataFrame, out: str = "customer_key") -> DataFrame:
    """Attach the customer dimension key; the join compares both ids as text.

    Only current dimension rows take part, and the condition sits in the
    join, so it never drops a transaction.
    """
    keys = dim_customer.where(F.coalesce(F.col("current_flag"), F.lit(False))).select(
        as_text(F.col("customer_id")).alias("_customer_text"), F.col("customer_id").alias(out)
    )
    return txn.join(keys, txn["customer_id"] == keys["_customer_text"], "left").drop("_customer_text")


def lookup_merchant(txn: DataFrame, dim_merchant: DataFrame, out: str = "merchant_key") -> DataFrame:
    """Attach the merchant dimension key; a merchant with two categories matches twice."""
    keys = dim_merchant.select(F.col("merchant_id").alias("_merchant_text"), F.col("merchant_id").alias(out))
    return txn.join(keys, txn["merchant_id"] == keys["_merchant_text"], "left").drop("_merchant_text")
