"""What was known when: features of a transaction as of its own moment, and how labels mature.

A transaction happens at its event time, but a fraud label or a correction is
known only once it has landed. Both clocks matter: a model trained on what
became known later does well in training only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.asof import totals_before
from ledgerline.operators.windows import MICROS_PER_SECOND, event_micros
from ledgerline.plans.latest import LATEST_TRANSACTIONS_CTE, transaction_key

#: Columns of the current transactions that the features are made of.
FEATURE_INPUTS = ["customer_id", "merchant_id", "device_id", "transaction_amount", "transaction_timestamp", "is_fraud", "received_at"]
#: Days after the event day for which the state of the labels is told.
LAST_AGE = 7


def point_in_time_features(latest: DataFrame) -> DataFrame:
    """One row per transaction of a known customer and time, with what its customer's earlier ones told by then.

    Only strictly earlier transactions count, and their fraud labels only if
    they had landed before. Later rows never change a row's features. ``latest``
    is read several times, so pass a stored table.
    """
    rows = latest.where("customer_id is not null and transaction_timestamp is not null")
    happened, landed = event_micros(F.col("transaction_timestamp")), event_micros(F.col("received_at"))
    known = F.when(F.col("is_fraud") & landed.isNotNull(), F.greatest(happened, landed))
    amount = F.col("transaction_amount")
    made = {"made": F.lit(1), "amounts": F.when(amount.isNotNull(), 1), "amount": amount, "last": happened}
    totals = totals_before(
        rows, "customer_id", happened, [(happened, made), (known, {"frauds": F.lit(1)})],
        {"made": F.sum, "amounts": F.sum, "amount": F.sum, "last": F.max, "frauds": F.sum},
    )
    for column, flag in (("device_id", "new_device"), ("merchant_id", "new_merchant")):
        first = rows.where(F.col(column).isNotNull()).groupBy("customer_id", column).agg(F.min("transaction_timestamp").alias("first_seen"))
        totals = totals.join(first, ["customer_id", column], "left").withColumn(flag, F.col("transaction_timestamp") <= F.col("first_seen")).drop("first_seen")
    return totals.select(
        "transaction_key",
        "customer_id",
        "transaction_timestamp",
        F.coalesce("made", F.lit(0)).cast("bigint").alias("prior_transactions"),
        F.try_divide(F.col("amount").cast("double"), F.col("amounts")).alias("prior_mean_amount"),
        ((happened - F.col("last")) / MICROS_PER_SECOND).alias("seconds_since_previous"),
        "new_device",
        "new_merchant",
        F.coalesce("frauds", F.lit(0)).cast("bigint").alias("prior_known_fraud"),
        "is_fraud",
    )


def fraud_label_maturation(raw: DataFrame) -> DataFrame:
    """Transactions and frauds of each event day as they were known 0 to 7 days later.

    A transaction is reduced to its last version of each arrival day, then to
    what changed and at which age. Adding the changes up gives the state at
    every age, without looking at the versions again for each.
    """
    landed = raw.where("received_at is not null").select(
        transaction_key(F.col("transaction_id")).alias("key"), "received_at", "id",
        F.coalesce("is_fraud", F.lit(False)).cast("int").alias("fraud"), F.to_date("transaction_timestamp").alias("event_date"),
    ).where("key is not null and key <> ''")
    version = F.max_by(F.struct("fraud", "event_date"), F.struct("received_at", "id"))
    daily = landed.groupBy("key", F.to_date("received_at").alias("day")).agg(version.alias("v"))
    # At most one version a day, in order; the last one tells the event day.
    keys = daily.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("day", "v"))).alias("versions"))
    keys = keys.select("versions", F.element_at("versions", -1)["v"]["event_date"].alias("event_date"), F.element_at("versions", -1)["day"].alias("newest"))
    changes = keys.select("event_date", "newest", F.posexplode("versions").alias("i", "version"), "versions").select(
        "event_date",
        "newest",
        F.greatest(F.date_diff(F.col("version.day"), F.col("event_date")), F.lit(0)).alias("age_days"),
        F.when(F.col("i") == 0, 1).otherwise(0).alias("new"),
        (F.col("version.v.fraud") - F.when(F.col("i") == 0, 0).otherwise(F.try_element_at("versions", F.greatest(F.col("i"), F.lit(1)))["v"]["fraud"])).alias("change"),
    )
    # From here on there is one row per event day and age.
    sums = changes.groupBy("event_date", "age_days").agg(F.sum("new").alias("new"), F.sum("change").alias("change"), F.max("newest").alias("newest"))
    days = sums.groupBy("event_date").agg(F.max("newest").alias("newest"), F.collect_list(F.struct("age_days", "new", "change")).alias("changes"))
    days = days.withColumn("newest", F.max("newest").over(Window.partitionBy(F.lit(0)))).where("event_date is not null")
    ages = days.select("*", F.explode(F.sequence(F.lit(0), F.lit(LAST_AGE))).alias("age_days")).where(F.date_add("event_date", F.col("age_days")) <= F.col("newest"))

    def until(field: str):
        due = F.filter("changes", lambda c: c["age_days"] <= F.col("age_days"))
        return F.aggregate(due, F.lit(0).cast("bigint"), lambda total, c: total + c[field])

    return ages.select("event_date", "age_days", until("new").alias("transactions"), until("change").alias("fraud_transactions")).where("transactions > 0")


# Reference SQL (DuckDB, tables as views under their names).
POINT_IN_TIME_FEATURES_SQL = LATEST_TRANSACTIONS_CTE + """
, t AS (SELECT * FROM latest WHERE customer_id IS NOT NULL AND transaction_timestamp IS NOT NULL)
SELECT t.transaction_key, t.customer_id, t.transaction_timestamp,
       COUNT(h.transaction_key) AS prior_transactions,
       SUM(h.transaction_amount)::DOUBLE / NULLIF(COUNT(h.transaction_amount), 0) AS prior_mean_amount,
       (epoch_us(t.transaction_timestamp) - epoch_us(MAX(h.transaction_timestamp))) / 1e6 AS seconds_since_previous,
       CASE WHEN t.device_id IS NOT NULL THEN COUNT(*) FILTER (WHERE h.device_id = t.device_id) = 0 END AS new_device,
       CASE WHEN t.merchant_id IS NOT NULL THEN COUNT(*) FILTER (WHERE h.merchant_id = t.merchant_id) = 0 END AS new_merchant,
       COUNT(*) FILTER (WHERE h.is_fraud AND h.received_at < t.transaction_timestamp) AS prior_known_fraud,
       t.is_fraud
FROM t LEFT JOIN t h ON h.customer_id = t.customer_id AND h.transaction_timestamp < t.transaction_timestamp
GROUP BY t.transaction_key, t.customer_id, t.transaction_timestamp, t.device_id, t.merchant_id, t.is_fraud
"""

FRAUD_LABEL_MATURATION_SQL = LATEST_TRANSACTIONS_CTE + """
, versions AS (
  SELECT lower(trim(transaction_id)) AS transaction_key, id, received_at, is_fraud FROM raw_transactions
  WHERE received_at IS NOT NULL AND lower(trim(transaction_id)) <> ''
),
states AS (
  SELECT l.transaction_timestamp::DATE AS event_date, a.age_days, v.transaction_key, arg_max(COALESCE(v.is_fraud, false), (v.received_at, v.id)) AS is_fraud
  FROM versions v JOIN latest l USING (transaction_key), (SELECT UNNEST(range(8))::INTEGER AS age_days) a
  WHERE l.transaction_timestamp IS NOT NULL AND v.received_at < l.transaction_timestamp::DATE + a.age_days + 1
    AND l.transaction_timestamp::DATE + a.age_days <= (SELECT MAX(received_at)::DATE FROM versions)
  GROUP BY ALL
)
SELECT event_date, age_days, COUNT(*) AS transactions, COUNT(*) FILTER (WHERE is_fraud) AS fraud_transactions
FROM states GROUP BY event_date, age_days
"""
