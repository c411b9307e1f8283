"""The marts layer: customer, device and merchant dimensions, the transaction
fact, and the per-customer fraud summary.

Full builds derive each table from staging. Incremental steps follow the
warehouse's loading rules: the customer dimension is type 1 (rows rewritten
only when a tracked attribute changes), devices, merchants and facts are
insert-only, so the first stored version wins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.casts import as_text, utc_instant
from ledgerline.operators.incremental import changed_rows, stamp_audit, unseen_keys
from ledgerline.operators.lookup import lookup_customer, lookup_merchant
from ledgerline.defaults import LOAD_TIME, PREVIOUS_AS_OF
from ledgerline.plans.raw import RAW_TRANSACTIONS_CTE
from ledgerline.schema import (
    CUSTOMER_PROFILE_COLUMNS,
    CUSTOMER_TRACKED_COLUMNS,
    DEVICE_COLUMNS,
    DIM_CUSTOMER_COLUMNS,
    FCT_TRANSACTIONS_COLUMNS,
    MERCHANT_COLUMNS,
    STG_BEHAVIOR_COLUMNS,
    STG_CUSTOMERS_COLUMNS,
    STG_TRANSACTIONS_COLUMNS,
    STG_DEVICES_COLUMNS,
    SUMMARY_COLUMNS,
)


def load_clock(load_time: str) -> Column:
    """The audit load time, an instant given as naive UTC text."""
    return utc_instant(load_time)


def customer_key(customer_id: Column) -> Column:
    """Numeric customer key: the id text as bigint, so leading zeros vanish."""
    return customer_id.try_cast("bigint")


# ---------------------------------------------------------------- full builds


def dim_customer_full(stg_customers: DataFrame, load_time: str) -> DataFrame:
    keyed = stg_customers.select(customer_key(F.col("customer_id")).alias("customer_id"), *CUSTOMER_PROFILE_COLUMNS)
    return stamp_audit(keyed, load_clock(load_time)).select(*DIM_CUSTOMER_COLUMNS)


def dim_device_full(stg_devices: DataFrame) -> DataFrame:
    return stg_devices.select(*DEVICE_COLUMNS)


def dim_merchant_full(stg_transactions: DataFrame) -> DataFrame:
    return stg_transactions.select(*MERCHANT_COLUMNS).distinct()


def looked_up_facts(stg_transactions: DataFrame, dim_customer: DataFrame, dim_merchant: DataFrame) -> DataFrame:
    """Staged transactions with their customer and merchant keys attached."""
    with_customer = lookup_customer(stg_transactions, dim_customer)
    with_both = lookup_merchant(with_customer, dim_merchant)
    return with_both.select(
        *[c for c in FCT_TRANSACTIONS_COLUMNS if c not in ("customer_id", "merchant_id")],
        F.col("customer_key").alias("customer_id"),
        F.col("merchant_key").alias("merchant_id"),
    )


def fct_transactions_full(stg_transactions: DataFrame, dim_customer: DataFrame, dim_merchant: DataFrame) -> DataFrame:
    return looked_up_facts(stg_transactions, dim_customer, dim_merchant)


# ---------------------------------------------------------- incremental steps


def dim_customer_delta(
    previous: DataFrame, stg_customers: DataFrame, load_time: str, null_safe: bool = False
) -> DataFrame:
    """Customer rows to (re)write: new keys, or keys whose tracked attributes changed."""
    source = stg_customers.where(F.col("customer_id").isNotNull()).select(
        customer_key(F.col("customer_id")).alias("customer_id"), *CUSTOMER_PROFILE_COLUMNS
    )
    changed = changed_rows(source, previous, "customer_id", CUSTOMER_TRACKED_COLUMNS, null_safe=null_safe)
    return stamp_audit(changed, load_clock(load_time)).select(*DIM_CUSTOMER_COLUMNS)


def dim_customer_scd1(
    previous: DataFrame, stg_customers: DataFrame, load_time: str, null_safe: bool = False
) -> DataFrame:
    """Type-1 refresh: unchanged customers keep their row and load date."""
    delta = dim_customer_delta(previous, stg_customers, load_time, null_safe)
    delta_keys = delta.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    kept = previous.join(delta_keys, on="customer_id", how="left_anti")
    return kept.select(*DIM_CUSTOMER_COLUMNS).unionByName(delta)


def dim_device_new_rows(previous: DataFrame, stg_devices: DataFrame) -> DataFrame:
    return unseen_keys(stg_devices, previous, "device_id").select(*DEVICE_COLUMNS)


def dim_device_insert_new(previous: DataFrame, stg_devices: DataFrame) -> DataFrame:
    return previous.select(*DEVICE_COLUMNS).unionByName(dim_device_new_rows(previous, stg_devices))


def dim_merchant_new_rows(previous: DataFrame, stg_transactions: DataFrame, null_aware: bool = False) -> DataFrame:
    candidates = stg_transactions.select(*MERCHANT_COLUMNS).distinct()
    return unseen_keys(candidates, previous, "merchant_id", null_aware=null_aware).select(*MERCHANT_COLUMNS)


def dim_merchant_insert_new(previous: DataFrame, stg_transactions: DataFrame, null_aware: bool = False) -> DataFrame:
    return previous.select(*MERCHANT_COLUMNS).unionByName(
        dim_merchant_new_rows(previous, stg_transactions, null_aware)
    )


def fct_new_rows(
    previous: DataFrame, stg_transactions: DataFrame, dim_customer: DataFrame, dim_merchant: DataFrame
) -> DataFrame:
    """Looked-up rows for staged transactions whose id the fact does not hold yet.

    The rows are dealt by their own id before the lookups: a customer with many
    transactions and several dimension rows multiplies them in all tasks, not in one.
    """
    fresh = unseen_keys(stg_transactions, previous, "transaction_id").repartition("transaction_id")
    return looked_up_facts(fresh, dim_customer, dim_merchant)


def fct_transactions_insert_new(
    previous: DataFrame, stg_transactions: DataFrame, dim_customer: DataFrame, dim_merchant: DataFrame
) -> DataFrame:
    return previous.select(*FCT_TRANSACTIONS_COLUMNS).unionByName(
        fct_new_rows(previous, stg_transactions, dim_customer, dim_merchant)
    )


# ------------------------------------------------------------------- summary


def _fact_totals(fct: DataFrame, key: Column) -> DataFrame:
    """Per-key fact totals, aggregated before any join (partial aggregation)."""
    return fct.where(key.isNotNull()).groupBy(key.alias("k")).agg(
        F.count("transaction_id").alias("n_txn"),
        F.count(F.when(F.col("is_fraud"), 1)).alias("n_fraud"),
        F.sum("fraud_score").alias("score_sum"),
        F.count("fraud_score").alias("score_n"),
        F.max("transaction_timestamp").alias("last_ts"),
    )


def _summarise(dim_keys: DataFrame, totals: DataFrame, multiplicity: Column, also: Sequence[str] = ()) -> DataFrame:
    joined = dim_keys.join(totals, dim_keys["customer_id"] == totals["k"], "left")
    return joined.select(
        F.col("customer_id"),
        F.coalesce(F.col("n_txn") * multiplicity, F.lit(0)).cast("bigint").alias("total_transactions"),
        F.coalesce(F.col("n_fraud") * multiplicity, F.lit(0)).cast("bigint").alias("total_fraud"),
        F.try_divide(F.col("score_sum").cast("double"), F.col("score_n")).alias("avg_fraud_score"),
        F.col("last_ts").alias("last_transaction_date"),
        *also,
    ).select(*SUMMARY_COLUMNS, *also)


def customer_fraud_summary(dim_customer: DataFrame, fct_transactions: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Per dimension customer id: transactions, fraud count, mean score, latest event time.

    Equivalent to joining every dimension row to its facts and grouping by
    customer, but the facts are totalled per key first and the dimension is
    reduced to (key, rows), so a heavy customer never fans out through the
    join. A key held by two dimension rows counts each fact twice, exactly as
    the row-level join would; the mean and the maximum are unaffected.
    ``also`` names totals to keep beside the summary's own columns.
    """
    dim_keys = dim_customer.groupBy("customer_id").agg(F.count(F.lit(1)).alias("dim_rows"))
    totals = _fact_totals(fct_transactions, F.col("customer_id"))
    return _summarise(dim_keys, totals, F.col("dim_rows"), also)


def fraud_summary_changes(before: tuple[DataFrame, DataFrame], after: tuple[DataFrame, DataFrame]) -> DataFrame:
    """Customers whose fraud summary is new or differs between two states of (dimension, fact).

    Means are compared as fractions: the same mean over more transactions can
    differ in its last digits as a floating-point number, and is no change.
    """
    exact = ("score_sum", "score_n")
    old, new = (customer_fraud_summary(*state, exact).alias(name) for state, name in ((before, "old"), (after, "new")))
    joined = new.join(old.withColumn("known", F.lit(True)), F.col("new.customer_id").eqNullSafe(F.col("old.customer_id")), "left")
    n = lambda side: F.coalesce(F.col(f"{side}.score_n"), F.lit(0))
    same = (F.col("new.score_sum") * n("old")).eqNullSafe(F.col("old.score_sum") * n("new"))
    for column in ("total_transactions", "total_fraud", "last_transaction_date"):
        same = same & F.col(f"new.{column}").eqNullSafe(F.col(f"old.{column}"))
    change = F.when(F.col("known").isNull(), "new").when(~same, "changed")
    rest = [F.col(f"new.{c}") for c in SUMMARY_COLUMNS if c != "customer_id"]
    return joined.select("new.customer_id", change.alias("change"), *rest).where("change is not null")


def customer_fraud_summary_true_counts(dim_customer: DataFrame, stg_transactions: DataFrame) -> DataFrame:
    """The summary with each staged transaction counted once.

    A staged row belongs to the dimension customer whose numeric id, written
    as text, equals the row's customer id exactly.
    """
    dim_keys = dim_customer.select("customer_id").distinct()
    totals = _fact_totals(stg_transactions, F.col("customer_id"))
    keyed = dim_keys.withColumn("_customer_text", as_text(F.col("customer_id")))
    joined = keyed.join(totals, keyed["_customer_text"] == totals["k"], "left")
    return joined.select(
        F.col("customer_id"),
        F.coalesce(F.col("n_txn"), F.lit(0)).cast("bigint").alias("total_transactions"),
        F.coalesce(F.col("n_fraud"), F.lit(0)).cast("bigint").alias("total_fraud"),
        F.try_divide(F.col("score_sum").cast("double"), F.col("score_n")).alias("avg_fraud_score"),
        F.col("last_ts").alias("last_transaction_date"),
    )


# The summary as a catalog view over the marts tables, evaluated on read. It
# totals facts per customer before joining, like customer_fraud_summary.
SUMMARY_VIEW_SQL = """
WITH d AS (
  SELECT customer_id, COUNT(*) AS dim_rows FROM {dim_customer} GROUP BY customer_id
),
t AS (
  SELECT customer_id AS k,
         COUNT(transaction_id) AS n_txn,
         COUNT(CASE WHEN is_fraud THEN 1 END) AS n_fraud,
         SUM(fraud_score) AS score_sum,
         COUNT(fraud_score) AS score_n,
         MAX(transaction_timestamp) AS last_ts
  FROM {fct_transactions}
  WHERE customer_id IS NOT NULL
  GROUP BY customer_id
)
SELECT d.customer_id,
       CAST(COALESCE(t.n_txn * d.dim_rows, 0) AS BIGINT) AS total_transactions,
       CAST(COALESCE(t.n_fraud * d.dim_rows, 0) AS BIGINT) AS total_fraud,
       TRY_DIVIDE(CAST(t.score_sum AS DOUBLE), t.score_n) AS avg_fraud_score,
       t.last_ts AS last_transaction_date
FROM d LEFT JOIN t ON d.customer_id = t.k
"""


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables as views under their names): a full refresh
# written as plain CTEs over the flatten, with the load time as a literal.


def _duckdb_key(column: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({column}), '[+-]?[0-9]+') THEN TRY_CAST(trim({column}) AS BIGINT) END"


def _models_sql(raw: str, prefix: str, load_time: str) -> str:
    """CTE definitions of every staging and mart table of a full build over ``raw``."""
    p = prefix
    return (
        f"{p}stg_transactions AS (SELECT " + ", ".join(STG_TRANSACTIONS_COLUMNS) + f" FROM {raw}),\n"
        f"{p}stg_behavior AS (SELECT " + ", ".join(STG_BEHAVIOR_COLUMNS) + f" FROM {raw}),\n"
        f"{p}stg_customers AS (\n  SELECT " + ", ".join(STG_CUSTOMERS_COLUMNS) + " FROM (\n"
        "    SELECT r.*, row_number() OVER (PARTITION BY customer_id ORDER BY received_at DESC NULLS FIRST, id DESC)"
        f" AS rn\n    FROM {raw} r) WHERE rn = 1\n),\n"
        f"{p}stg_devices AS (\n  SELECT " + ", ".join(STG_DEVICES_COLUMNS) + " FROM (\n"
        "    SELECT r.*, row_number() OVER (PARTITION BY device_id ORDER BY received_at DESC NULLS FIRST, id DESC)"
        f" AS rn\n    FROM {raw} r) WHERE rn = 1\n),\n"
        f"{p}dim_customer AS (\n  SELECT " + _duckdb_key("customer_id") + " AS customer_id, "
        + ", ".join(CUSTOMER_PROFILE_COLUMNS)
        + f",\n    TIMESTAMPTZ '{load_time}+00' AS load_date, true AS current_flag FROM {p}stg_customers\n),\n"
        f"{p}dim_device AS (SELECT " + ", ".join(DEVICE_COLUMNS) + f" FROM {p}stg_devices),\n"
        f"{p}dim_merchant AS (SELECT DISTINCT merchant_id, merchant_category FROM {p}stg_transactions),\n"
        f"{p}fct_transactions AS (\n  SELECT "
        + ", ".join(f"t.{c}" for c in FCT_TRANSACTIONS_COLUMNS if c not in ("customer_id", "merchant_id"))
        + ",\n    c.customer_id AS customer_id, m.merchant_id AS merchant_id\n"
        f"  FROM {p}stg_transactions t\n"
        f"  LEFT JOIN {p}dim_customer c ON CAST(c.customer_id AS VARCHAR) = t.customer_id\n"
        f"  LEFT JOIN {p}dim_merchant m ON m.merchant_id = t.merchant_id\n)"
    )


FULL_MODELS_CTE = RAW_TRANSACTIONS_CTE.rstrip() + ",\n" + _models_sql("raw_transactions", "", LOAD_TIME) + "\n"

STG_TRANSACTIONS_FULL_SQL = FULL_MODELS_CTE + "SELECT * FROM stg_transactions"
STG_BEHAVIOR_FULL_SQL = FULL_MODELS_CTE + "SELECT * FROM stg_behavior"
STG_CUSTOMERS_FULL_SQL = FULL_MODELS_CTE + "SELECT * FROM stg_customers"
STG_MERCHANTS_SQL = FULL_MODELS_CTE + "SELECT DISTINCT merchant_id, merchant_category FROM stg_transactions"
DIM_CUSTOMER_FULL_SQL = FULL_MODELS_CTE + "SELECT * FROM dim_customer"
DIM_MERCHANT_FULL_SQL = FULL_MODELS_CTE + "SELECT * FROM dim_merchant"
FCT_TRANSACTIONS_FULL_SQL = FULL_MODELS_CTE + "SELECT * FROM fct_transactions"

CUSTOMER_FRAUD_SUMMARY_SQL = FULL_MODELS_CTE + """
SELECT c.customer_id,
       COUNT(f.transaction_id) AS total_transactions,
       COUNT(*) FILTER (WHERE f.is_fraud) AS total_fraud,
       SUM(f.fraud_score)::DOUBLE / NULLIF(COUNT(f.fraud_score), 0) AS avg_fraud_score,
       MAX(f.transaction_timestamp) AS last_transaction_date
FROM dim_customer c
LEFT JOIN fct_transactions f ON f.customer_id = c.customer_id
GROUP BY c.customer_id
"""

CUSTOMER_FRAUD_SUMMARY_TRUE_COUNTS_SQL = FULL_MODELS_CTE + """
SELECT d.customer_id,
       COUNT(t.transaction_id) AS total_transactions,
       COUNT(*) FILTER (WHERE t.is_fraud) AS total_fraud,
       SUM(t.fraud_score)::DOUBLE / NULLIF(COUNT(t.fraud_score), 0) AS avg_fraud_score,
       MAX(t.transaction_timestamp) AS last_transaction_date
FROM (SELECT DISTINCT customer_id FROM dim_customer) d
LEFT JOIN stg_transactions t ON t.customer_id = CAST(d.customer_id AS VARCHAR)
GROUP BY d.customer_id
"""


def _staging_step_sql(name: str, key: str, columns: list[str], latest_per_key: bool) -> str:
    picked = (
        f"SELECT {', '.join(columns)} FROM (\n"
        f"    SELECT r.*, row_number() OVER (PARTITION BY {key} ORDER BY received_at DESC NULLS FIRST, id DESC) AS rn\n"
        f"    FROM raw_transactions r WHERE received_at > (SELECT m FROM mark_{name})) WHERE rn = 1"
        if latest_per_key
        else f"SELECT {', '.join(columns)} FROM raw_transactions WHERE received_at > (SELECT m FROM mark_{name})"
    )
    return (
        f"mark_{name} AS (SELECT COALESCE(MAX(received_at), TIMESTAMP '1900-01-01') AS m FROM prev_{name}),\n"
        f"batch_{name} AS (\n  {picked}\n),\n"
        f"cur_{name} AS (\n"
        f"  SELECT * FROM prev_{name} p WHERE NOT EXISTS (SELECT 1 FROM batch_{name} b WHERE b.{key} = p.{key})\n"
        f"  UNION ALL SELECT * FROM batch_{name}\n)"
    )


def _scd1_sql(suffix: str, null_safe: bool, load_time: str) -> str:
    if null_safe:
        changed = " OR ".join(f"n.{c} IS DISTINCT FROM e.{c}" for c in CUSTOMER_TRACKED_COLUMNS)
    else:
        changed = " OR ".join(f"COALESCE(n.{c} <> e.{c}, false)" for c in CUSTOMER_TRACKED_COLUMNS)
    profile = ", ".join(f"n.{c}" for c in CUSTOMER_PROFILE_COLUMNS)
    return (
        f"scd_delta{suffix} AS (\n"
        f"  SELECT n.customer_id, {profile}, TIMESTAMPTZ '{load_time}+00' AS load_date, true AS current_flag\n"
        "  FROM scd_source n LEFT JOIN prev_dim_customer e ON e.customer_id = n.customer_id\n"
        f"  WHERE e.customer_id IS NULL OR {changed}\n),\n"
        f"cur_dim_customer{suffix} AS (\n"
        "  SELECT * FROM prev_dim_customer p WHERE p.customer_id IS NULL\n"
        f"    OR NOT EXISTS (SELECT 1 FROM scd_delta{suffix} d WHERE d.customer_id = p.customer_id)\n"
        f"  UNION ALL SELECT * FROM scd_delta{suffix}\n)"
    )


def incremental_step_ctes(load_time: str) -> str:
    """CTE definitions of one incremental step.

    They read ``raw_transactions`` and the previous tables ``prev_<table>``
    and define ``cur_<table>`` for every staging and mart table.
    """
    return (
        _staging_step_sql("stg_transactions", "transaction_id", STG_TRANSACTIONS_COLUMNS, False)
        + ",\n"
        + _staging_step_sql("stg_behavior", "transaction_id", STG_BEHAVIOR_COLUMNS, False)
        + ",\n"
        + _staging_step_sql("stg_customers", "customer_id", STG_CUSTOMERS_COLUMNS, True)
        + ",\n"
        + _staging_step_sql("stg_devices", "device_id", STG_DEVICES_COLUMNS, True)
        + ",\ncur_stg_merchants AS (SELECT DISTINCT merchant_id, merchant_category FROM cur_stg_transactions)"
        + ",\nscd_source AS (\n  SELECT "
        + _duckdb_key("customer_id")
        + " AS customer_id, "
        + ", ".join(CUSTOMER_PROFILE_COLUMNS)
        + " FROM cur_stg_customers WHERE customer_id IS NOT NULL\n),\n"
        + _scd1_sql("", False, load_time)
        + ",\n"
        + _scd1_sql("_null_safe", True, load_time)
        + ",\ncur_dim_device AS (\n  SELECT * FROM prev_dim_device\n  UNION ALL SELECT "
        + ", ".join(f"s.{c}" for c in DEVICE_COLUMNS)
        + " FROM cur_stg_devices s\n"
        "  WHERE s.device_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM prev_dim_device p WHERE p.device_id = s.device_id)\n),\n"
        "merchant_candidates AS (SELECT DISTINCT merchant_id, merchant_category FROM cur_stg_transactions),\n"
        "cur_dim_merchant AS (\n  SELECT * FROM prev_dim_merchant\n  UNION ALL SELECT * FROM merchant_candidates c\n"
        "  WHERE c.merchant_id IS NOT NULL\n"
        "    AND NOT EXISTS (SELECT 1 FROM prev_dim_merchant p WHERE p.merchant_id = c.merchant_id)\n),\n"
        "cur_dim_merchant_null_aware AS (\n  SELECT * FROM prev_dim_merchant\n  UNION ALL SELECT * FROM merchant_candidates c\n"
        "  WHERE (SELECT COUNT(*) FROM prev_dim_merchant) = 0\n"
        "     OR ((SELECT COUNT(*) FROM prev_dim_merchant WHERE merchant_id IS NULL) = 0\n"
        "         AND c.merchant_id IS NOT NULL\n"
        "         AND NOT EXISTS (SELECT 1 FROM prev_dim_merchant p WHERE p.merchant_id = c.merchant_id))\n),\n"
        "cur_fct_transactions AS (\n  SELECT * FROM prev_fct_transactions\n  UNION ALL SELECT "
        + ", ".join(f"t.{c}" for c in FCT_TRANSACTIONS_COLUMNS if c not in ("customer_id", "merchant_id"))
        + ", c.customer_id, m.merchant_id\n"
        "  FROM cur_stg_transactions t\n"
        "  LEFT JOIN cur_dim_customer c ON CAST(c.customer_id AS VARCHAR) = t.customer_id\n"
        "  LEFT JOIN cur_dim_merchant m ON m.merchant_id = t.merchant_id\n"
        "  WHERE t.transaction_id IS NOT NULL\n"
        "    AND NOT EXISTS (SELECT 1 FROM prev_fct_transactions f WHERE f.transaction_id = t.transaction_id)\n)"
    )


def full_model_ctes(raw: str, prefix: str, load_time: str) -> str:
    """CTE definitions of a full build over ``raw``, tables named ``<prefix><table>``."""
    return _models_sql(raw, prefix, load_time)


# One incremental step from the state as of PREVIOUS_AS_OF (every model built
# from the landing rows visible then), with load time LOAD_TIME.
INCREMENTAL_MODELS_CTE = (
    RAW_TRANSACTIONS_CTE.rstrip()
    + ",\nprev_raw AS (\n  SELECT * FROM raw_transactions\n"
    f"  WHERE received_at IS NULL OR received_at <= TIMESTAMP '{PREVIOUS_AS_OF}'\n),\n"
    + _models_sql("prev_raw", "prev_", PREVIOUS_AS_OF)
    + ",\n"
    + incremental_step_ctes(LOAD_TIME)
    + "\n"
)

# The marts rebuilt whole from the staging tables of that step, and their summary.
REBUILT_MARTS_SUMMARY_SQL = INCREMENTAL_MODELS_CTE.rstrip() + """,
rebuilt AS (
  SELECT t.*, c.customer_key FROM cur_stg_transactions t
  LEFT JOIN (SELECT """ + _duckdb_key("customer_id") + """ AS customer_key FROM cur_stg_customers) c ON CAST(c.customer_key AS VARCHAR) = t.customer_id
  LEFT JOIN (SELECT DISTINCT merchant_id, merchant_category FROM cur_stg_transactions) m ON m.merchant_id = t.merchant_id
)
SELECT d.customer_id, COUNT(f.transaction_id) AS total_transactions, COUNT(*) FILTER (WHERE f.is_fraud) AS total_fraud,
       SUM(f.fraud_score)::DOUBLE / NULLIF(COUNT(f.fraud_score), 0) AS avg_fraud_score, MAX(f.transaction_timestamp) AS last_transaction_date
FROM (SELECT """ + _duckdb_key("customer_id") + """ AS customer_id FROM cur_stg_customers) d
LEFT JOIN rebuilt f ON f.customer_key = d.customer_id
GROUP BY d.customer_id
"""

STG_TRANSACTIONS_INCREMENTAL_SQL = INCREMENTAL_MODELS_CTE + "SELECT * FROM cur_stg_transactions"
STG_BEHAVIOR_INCREMENTAL_SQL = INCREMENTAL_MODELS_CTE + "SELECT * FROM cur_stg_behavior"
STG_CUSTOMERS_INCREMENTAL_SQL = INCREMENTAL_MODELS_CTE + "SELECT * FROM cur_stg_customers"
STG_DEVICES_INCREMENTAL_SQL = INCREMENTAL_MODELS_CTE + "SELECT * FROM cur_stg_devices"
DIM_CUSTOMER_SCD1_SQL = INCREMENTAL_MODELS_CTE + "SELECT * FROM cur_dim_customer"
DIM_CUSTOMER_SCD1_NULL_SAFE_SQL = INCREMENTAL_MODELS_CTE + "SELECT * FROM cur_dim_customer_null_safe"
DIM_DEVICE_INSERT_NEW_SQL = INCREMENTAL_MODELS_CTE + "SELECT * FROM cur_dim_device"
DIM_MERCHANT_INSERT_NEW_SQL = INCREMENTAL_MODELS_CTE + "SELECT * FROM cur_dim_merchant"
DIM_MERCHANT_INSERT_NEW_NULL_AWARE_SQL = INCREMENTAL_MODELS_CTE + "SELECT * FROM cur_dim_merchant_null_aware"
FCT_TRANSACTIONS_INSERT_NEW_SQL = INCREMENTAL_MODELS_CTE + "SELECT * FROM cur_fct_transactions"
STG_DEVICES_FULL_SQL = FULL_MODELS_CTE + "SELECT * FROM stg_devices"
DIM_DEVICE_FULL_SQL = FULL_MODELS_CTE + "SELECT * FROM dim_device"
RAW_TRANSACTIONS_SQL = FULL_MODELS_CTE + "SELECT * FROM raw_transactions"

FULL_REFRESH_ALL_LAYERS_SQL = FULL_MODELS_CTE + "\n" + "\nUNION ALL\n".join(
    [
        *[
            f"SELECT '{t}' AS table_name, COUNT(*) AS row_count FROM {t}"
            for t in [
                "raw_transactions", "stg_transactions", "stg_behavior", "stg_customers", "stg_devices",
            ]
        ],
        "SELECT 'stg_merchants' AS table_name, COUNT(*) AS row_count FROM "
        "(SELECT DISTINCT merchant_id, merchant_category FROM stg_transactions)",
        *[
            f"SELECT '{t}' AS table_name, COUNT(*) AS row_count FROM {t}"
            for t in ["dim_customer", "dim_device", "dim_merchant", "fct_transactions"]
        ],
        "SELECT 'vw_customer_fraud_summary' AS table_name, COUNT(*) AS row_count FROM "
        "(SELECT DISTINCT customer_id FROM dim_customer)",
    ]
)
