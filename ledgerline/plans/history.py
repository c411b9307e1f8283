"""Type-2 histories rebuilt from the arrivals: one row per version of an entity.

A new version opens at an entity's first row and whenever the tracked
attributes differ from the row that arrived just before (NULL compared as a
value), so returning to earlier values opens a new version too.

An entity can hold a large share of all rows (one customer sends a tenth of
all events), so no window runs over a whole entity. Rows are split by
arrival day: ordered windows run per (entity, day), and three small
per-(entity, day) summaries carry what crosses a day boundary: the last row
of the previous active day, the number of versions opened on earlier days,
and the start of the next version.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.plans.latest import numeric_id
from ledgerline.plans.raw import RAW_TRANSACTIONS_CTE


def versions(rows: DataFrame, key: str, attrs: list[str]) -> DataFrame:
    """Versions of each ``key`` from rows with ``received_at``, ``id`` and ``attrs``.

    Columns: key, version, attrs, valid_from, valid_to, is_current.
    """
    order = F.struct("received_at", "id")
    rows = rows.withColumn("_day", F.to_date("received_at"))
    in_day = Window.partitionBy(key, "_day").orderBy("received_at", "id")
    by_day = Window.partitionBy(key).orderBy("_day")

    # The last row of each (key, day), and that of the key's previous active day.
    days = rows.groupBy(key, "_day").agg(F.max_by(F.struct(*attrs), order).alias("_last"))
    days = days.select(key, "_day", F.lag("_last").over(by_day).alias("_before"))

    marked = rows.join(days, [key, "_day"]).withColumn("_first_in_day", F.row_number().over(in_day) == 1)
    changed: Column = F.lit(False)
    for a in attrs:
        previous = F.when(F.col("_first_in_day"), F.col("_before")[a]).otherwise(F.lag(a).over(in_day))
        changed = changed | ~F.col(a).eqNullSafe(previous)
    opens = (F.col("_first_in_day") & F.col("_before").isNull()) | changed
    starts = (
        marked.withColumn("_opens", opens)
        .where("_opens")
        .select(key, "_day", *attrs, F.col("received_at").alias("valid_from"), "id")
    )

    # Versions opened on earlier days, and where the next active day's first version starts.
    per_day = starts.groupBy(key, "_day").agg(
        F.count(F.lit(1)).alias("_n"), F.min_by("valid_from", F.struct("valid_from", "id")).alias("_first_from")
    )
    per_day = per_day.select(
        key,
        "_day",
        F.coalesce(F.sum("_n").over(by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_earlier"),
        F.lead("_first_from").over(by_day).alias("_next_day_from"),
    )
    start_order = Window.partitionBy(key, "_day").orderBy("valid_from", "id")
    numbered = starts.join(per_day, [key, "_day"]).select(
        key,
        (F.col("_earlier") + F.row_number().over(start_order)).cast("int").alias("version"),
        *attrs,
        "valid_from",
        F.coalesce(F.lead("valid_from").over(start_order), F.col("_next_day_from")).alias("valid_to"),
    )
    return numbered.withColumn("is_current", F.col("valid_to").isNull())


def customer_scd2_history(raw: DataFrame) -> DataFrame:
    """Versions of customer contact profiles, keyed by the numeric customer id."""
    attrs = ["customer_email", "customer_phone", "customer_location", "customer_previous_fraud"]
    rows = (
        raw.where(F.col("customer_id").isNotNull() & F.col("received_at").isNotNull())
        .select(numeric_id(F.col("customer_id")).alias("customer_id"), "received_at", "id", *attrs)
        .where(F.col("customer_id").isNotNull())
    )
    out = versions(rows, "customer_id", attrs)
    return out.select("customer_id", "version", *attrs, "valid_from", "valid_to", "is_current")


def device_scd2_history(raw: DataFrame) -> DataFrame:
    """Versions of device attributes, keyed by the exact device id text."""
    attrs = ["device_type", "device_os", "browser"]
    rows = raw.where(F.col("device_id").isNotNull() & F.col("received_at").isNotNull()).select(
        "device_id", "received_at", "id", *attrs
    )
    out = versions(rows, "device_id", attrs)
    return out.select("device_id", "version", *attrs, "valid_from", "valid_to", "is_current")


def _history_sql(key_expr: str, key_name: str, source_key: str, attrs: list[str]) -> str:
    lags = ", ".join(f"lag({a}) OVER w AS prev_{a}" for a in attrs)
    changed = " OR ".join(f"{a} IS DISTINCT FROM prev_{a}" for a in attrs)
    cols = ", ".join(attrs)
    return RAW_TRANSACTIONS_CTE + f"""
, keyed AS (
  SELECT {key_expr} AS k, received_at, id, {cols}
  FROM raw_transactions WHERE {source_key} IS NOT NULL AND received_at IS NOT NULL
),
ordered AS (
  SELECT k, received_at, id, {cols}, row_number() OVER w AS rn, {lags}
  FROM keyed WHERE k IS NOT NULL
  WINDOW w AS (PARTITION BY k ORDER BY received_at, id)
),
starts AS (SELECT * FROM ordered WHERE rn = 1 OR {changed})
SELECT k AS {key_name},
       CAST(row_number() OVER v AS INTEGER) AS version, {cols},
       received_at AS valid_from, lead(received_at) OVER v AS valid_to,
       lead(received_at) OVER v IS NULL AS is_current
FROM starts
WINDOW v AS (PARTITION BY k ORDER BY received_at, id)
"""


# Reference SQL (DuckDB): plain per-entity windows over the flatten.
CUSTOMER_SCD2_HISTORY_SQL = _history_sql(
    "CASE WHEN regexp_full_match(trim(customer_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(customer_id) AS BIGINT) END",
    "customer_id",
    "customer_id",
    ["customer_email", "customer_phone", "customer_location", "customer_previous_fraud"],
)
DEVICE_SCD2_HISTORY_SQL = _history_sql("device_id", "device_id", "device_id", ["device_type", "device_os", "browser"])
