"""Fraud analytics over the current transactions and the raw arrivals.

Every report is one or two aggregations. Wide per-flag reports are computed
in a single pass with one conditional count per flag and then unpivoted, so
the data is read once however many flags there are.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.casts import seconds_between
from ledgerline.operators.windows import MICROS_PER_SECOND, trailing_aggregates, trailing_count, trailing_sum
from ledgerline.plans.latest import LATEST_TRANSACTIONS_CTE
from ledgerline.plans.raw import RAW_TRANSACTIONS_CTE
from ledgerline.schema import RISK_FLAGS

DAY = 24 * 3600 * MICROS_PER_SECOND
HOUR = 3600 * MICROS_PER_SECOND


def _is_true(c: str | Column) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c, F.lit(False))


def _count_true(c: str | Column) -> Column:
    return F.count(F.when(_is_true(c), 1))


def _rate(num: str, den: str) -> Column:
    return F.try_divide(F.col(num).cast("double"), F.col(den))


def _fraud_amount() -> Column:
    return F.coalesce(F.sum(F.when(_is_true("is_fraud"), F.col("transaction_amount"))), F.lit(0)).cast(
        "decimal(28,2)"
    )


def daily_fraud_kpis(latest: DataFrame) -> DataFrame:
    return (
        latest.where(F.col("transaction_timestamp").isNotNull())
        .groupBy(F.to_date("transaction_timestamp").alias("event_date"))
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            _count_true("is_fraud").alias("fraud_transactions"),
            _fraud_amount().alias("fraud_amount"),
            _count_true("chargeback_flag").alias("chargebacks"),
            F.count(F.when(F.col("transaction_status") == "approved", 1)).alias("approved"),
        )
        .select(
            "event_date",
            "transactions",
            "fraud_transactions",
            "fraud_amount",
            "chargebacks",
            _rate("approved", "transactions").alias("approved_share"),
        )
    )


def fraud_rate_by_category_method(latest: DataFrame) -> DataFrame:
    return (
        latest.groupBy("merchant_category", "payment_method")
        .agg(F.count(F.lit(1)).alias("transactions"), _count_true("is_fraud").alias("fraud_transactions"))
        .withColumn("fraud_rate", _rate("fraud_transactions", "transactions"))
    )


def merchant_risk_profile(latest: DataFrame) -> DataFrame:
    return (
        latest.where(F.col("merchant_id").isNotNull())
        .groupBy("merchant_id")
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            _count_true("is_fraud").alias("fraud_transactions"),
            _count_true("chargeback_flag").alias("chargebacks"),
            _fraud_amount().alias("fraud_amount"),
        )
        .select(
            "merchant_id",
            "transactions",
            "fraud_transactions",
            "chargebacks",
            _rate("fraud_transactions", "transactions").alias("fraud_rate"),
            _rate("chargebacks", "transactions").alias("chargeback_rate"),
            "fraud_amount",
        )
    )


def top_merchants_by_fraud_amount(latest: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` merchants with the largest fraudulent amount (ties: smaller id first)."""
    per_merchant = (
        latest.where(F.col("merchant_id").isNotNull() & _is_true("is_fraud"))
        .groupBy("merchant_id")
        .agg(_fraud_amount().alias("fraud_amount"), F.count(F.lit(1)).alias("fraud_transactions"))
    )
    # The limit runs as a per-partition top-n before one small merge; the
    # rank is then numbered over at most n rows.
    top = per_merchant.orderBy(F.desc("fraud_amount"), F.asc("merchant_id")).limit(n)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("fraud_amount"), F.asc("merchant_id")))
    )
    return ranked.select(F.col("rank").cast("int"), "merchant_id", "fraud_amount", "fraud_transactions")


def _unpivot(wide: DataFrame, rows: list[tuple[list[str], list[str]]], names: list[str]) -> DataFrame:
    """Turn a one-row frame into several rows: each entry gives literal labels and column names."""
    structs = []
    for labels, cols in rows:
        fields = [F.lit(x).alias(names[i]) for i, x in enumerate(labels)]
        fields += [F.col(c).alias(names[len(labels) + j]) for j, c in enumerate(cols)]
        structs.append(F.struct(*fields))
    return wide.select(F.inline(F.array(*structs)))


def risk_flag_lift(latest: DataFrame, flags: list[str] = RISK_FLAGS) -> DataFrame:
    """Precision and recall of each carried risk flag against the fraud label."""
    fraud = _is_true("is_fraud")
    aggs = [F.count(F.when(fraud, 1)).alias("all_fraud")]
    for f in flags:
        aggs.append(_count_true(f).alias(f"{f}__n"))
        aggs.append(F.count(F.when(_is_true(f) & fraud, 1)).alias(f"{f}__fraud"))
    wide = latest.agg(*aggs)
    rows = [([f], [f"{f}__n", f"{f}__fraud", "all_fraud"]) for f in flags]
    long = _unpivot(wide, rows, ["flag", "flagged", "flagged_fraud", "all_fraud"])
    return long.select(
        "flag",
        "flagged",
        "flagged_fraud",
        _rate("flagged_fraud", "flagged").alias("precision"),
        _rate("flagged_fraud", "all_fraud").alias("recall"),
    )


def risk_flag_pairs(latest: DataFrame, flags: list[str] = RISK_FLAGS) -> DataFrame:
    """Co-occurrence of every pair of risk flags and the fraud share when both fire."""
    fraud = _is_true("is_fraud")
    pairs = list(combinations(flags, 2))
    aggs = []
    for i, (a, b) in enumerate(pairs):
        both = _is_true(a) & _is_true(b)
        aggs.append(F.count(F.when(both, 1)).alias(f"p{i}__both"))
        aggs.append(F.count(F.when(both & fraud, 1)).alias(f"p{i}__fraud"))
    wide = latest.agg(*aggs)
    rows = [([a, b], [f"p{i}__both", f"p{i}__fraud"]) for i, (a, b) in enumerate(pairs)]
    long = _unpivot(wide, rows, ["flag_a", "flag_b", "both", "both_fraud"])
    return long.withColumn("fraud_rate", _rate("both_fraud", "both"))


def fraud_score_deciles(latest: DataFrame) -> DataFrame:
    """Observed fraud rate per tenth of the 0-100 score range (out-of-range scores clamp)."""
    decile = F.least(F.greatest(F.floor(F.col("fraud_score") / 10) + 1, F.lit(1)), F.lit(10)).cast("int")
    return (
        latest.where(F.col("fraud_score").isNotNull())
        .groupBy(decile.alias("decile"))
        .agg(F.count(F.lit(1)).alias("transactions"), _count_true("is_fraud").alias("fraud_transactions"))
        .withColumn("fraud_rate", _rate("fraud_transactions", "transactions"))
    )


def recomputed_customer_activity(latest: DataFrame) -> DataFrame:
    """Each transaction's trailing 24-hour and 7-day customer activity, recomputed.

    Windows cover the customer's other transactions in ``[t - 7 days, t)``
    and ``[t - 24 hours, t)``; the sender's own figures sit beside them.
    """
    rows = latest.where(F.col("customer_id").isNotNull() & F.col("transaction_timestamp").isNotNull()).select(
        "transaction_key",
        "customer_id",
        "transaction_timestamp",
        "transaction_amount",
        "transaction_count_last_7d",
        "average_transaction_amount_last_7d",
    )
    counted = trailing_aggregates(
        rows,
        "customer_id",
        "transaction_timestamp",
        lookback_micros=7 * DAY,
        frames={
            "computed_count_24h": (-DAY, -1, F.count),
            "computed_count_7d": (-7 * DAY, -1, F.count),
            "amount_sum_7d": (-7 * DAY, -1, trailing_sum("transaction_amount")),
            "amount_n_7d": (-7 * DAY, -1, trailing_count("transaction_amount")),
        },
    )
    return counted.select(
        "transaction_key",
        "customer_id",
        "transaction_timestamp",
        F.col("computed_count_24h").cast("bigint"),
        F.col("computed_count_7d").cast("bigint"),
        F.try_divide(F.col("amount_sum_7d").cast("double"), F.col("amount_n_7d")).alias("computed_avg_7d"),
        F.col("transaction_count_last_7d").alias("reported_count_7d"),
        F.col("average_transaction_amount_last_7d").alias("reported_avg_7d"),
    )


def velocity_bursts(latest: DataFrame, threshold: int = 10) -> DataFrame:
    """Transactions made while their customer had ``threshold`` or more within one hour."""
    rows = latest.where(F.col("customer_id").isNotNull() & F.col("transaction_timestamp").isNotNull()).select(
        "transaction_key", "customer_id", "transaction_timestamp", "is_fraud"
    )
    counted = trailing_aggregates(
        rows,
        "customer_id",
        "transaction_timestamp",
        lookback_micros=HOUR,
        frames={"count_1h": (-(HOUR - 1), 0, F.count)},
        bucket_micros=DAY,
    )
    return counted.where(F.col("count_1h") >= threshold).select(
        "transaction_key", "customer_id", "transaction_timestamp", F.col("count_1h").cast("bigint"), "is_fraud"
    )


def shared_ip_customers(latest: DataFrame) -> DataFrame:
    return (
        latest.where(F.col("ip_address").isNotNull() & F.col("customer_id").isNotNull())
        .groupBy("ip_address")
        .agg(
            F.countDistinct("customer_id").alias("customers"),
            F.count(F.lit(1)).alias("transactions"),
            _count_true("is_fraud").alias("fraud_transactions"),
        )
        .where(F.col("customers") >= 2)
    )


def json_object_string(text: Column, key: str) -> Column:
    """A string member of a JSON object held as text; NULL when the text is not
    an object, lacks the key, or the member is not a string."""
    member = F.from_json(text, f"struct<`{key}`: variant>")[key]
    return F.when(F.schema_of_variant(member) == "STRING", F.variant_get(member, "$", "string"))


def customer_footprint(latest: DataFrame) -> DataFrame:
    return (
        latest.where(F.col("customer_id").isNotNull())
        .withColumn("country", json_object_string(F.col("ip_geolocation"), "country"))
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.countDistinct("device_id").alias("devices"),
            F.countDistinct("ip_address").alias("ips"),
            F.countDistinct("country").alias("countries"),
            _count_true("is_fraud").alias("fraud_transactions"),
        )
    )


def geo_mismatch_by_country(latest: DataFrame) -> DataFrame:
    located = latest.select(
        json_object_string(F.col("ip_geolocation"), "country").alias("country"),
        json_object_string(F.col("ip_geolocation"), "city").alias("city"),
        "customer_location",
        "is_fraud",
    )
    both = F.col("customer_location").isNotNull() & F.col("city").isNotNull()
    return located.groupBy("country").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count(F.when(both, 1)).alias("compared"),
        F.count(F.when(both & (F.col("customer_location") != F.col("city")), 1)).alias("mismatched"),
        _count_true("is_fraud").alias("fraud_transactions"),
    )


def approx_distinct_customers_by_merchant_day(latest: DataFrame, log_buckets: int = 14) -> DataFrame:
    """Distinct customers per merchant and event day from mergeable sketches, exact for small counts."""
    return (
        latest.where(
            F.col("merchant_id").isNotNull()
            & F.col("customer_id").isNotNull()
            & F.col("transaction_timestamp").isNotNull()
        )
        .groupBy("merchant_id", F.to_date("transaction_timestamp").alias("event_date"))
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", log_buckets)).alias("customers"),
        )
    )


def approx_amount_quantiles_by_category(latest: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of the amount per category, from quantile sketches."""
    q = F.percentile_approx(F.col("transaction_amount").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (
        latest.where(F.col("transaction_amount").isNotNull())
        .groupBy("merchant_category")
        .agg(F.count(F.lit(1)).alias("transactions"), q.alias("q"))
        .select(
            "merchant_category",
            "transactions",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
    )


def _lag_rows(raw: DataFrame) -> DataFrame:
    return raw.where(F.col("transaction_timestamp").isNotNull() & F.col("received_at").isNotNull()).withColumn(
        "lag", seconds_between(F.col("received_at"), F.col("transaction_timestamp"))
    )


def approx_arrival_lag_quantiles(raw: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 99th percentile of event-to-landing delay per arrival day."""
    q = F.percentile_approx("lag", [0.5, 0.99], accuracy)
    return (
        _lag_rows(raw)
        .groupBy(F.to_date("received_at").alias("arrival_date"))
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
        .select("arrival_date", "rows", F.col("q")[0].alias("p50_lag"), F.col("q")[1].alias("p99_lag"))
    )


def event_to_arrival_lag_by_day(raw: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Delay from event time to landing per event day; the mean is an exact
    microsecond sum divided once, so it does not depend on summation order."""
    micros = F.timestamp_diff("MICROSECOND", F.col("transaction_timestamp"), F.col("received_at"))
    return (
        _lag_rows(raw)
        .withColumn("lag_micros", micros)
        .groupBy(F.to_date("transaction_timestamp").alias("event_date"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            (F.sum("lag_micros").cast("double") / F.count(F.lit(1)) / 1e6).alias("mean_lag_seconds"),
            (F.max("lag_micros") / 1e6).alias("max_lag_seconds"),
            F.count(F.when(F.col("lag_micros") > late_after_seconds * 1_000_000, 1)).alias("late_rows"),
        )
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables as views under their names) for the reports
# whose result plain SQL states exactly.

def _flag_lift_sql() -> str:
    parts = [
        f"SELECT '{f}' AS flag, COUNT(*) FILTER (WHERE COALESCE({f}, false)) AS flagged,\n"
        f"  COUNT(*) FILTER (WHERE COALESCE({f}, false) AND COALESCE(is_fraud, false)) AS flagged_fraud,\n"
        f"  COUNT(*) FILTER (WHERE COALESCE(is_fraud, false)) AS all_fraud FROM latest"
        for f in RISK_FLAGS
    ]
    return (
        LATEST_TRANSACTIONS_CTE
        + "SELECT flag, flagged, flagged_fraud,\n"
        "  CASE WHEN flagged > 0 THEN flagged_fraud::DOUBLE / flagged END AS precision,\n"
        "  CASE WHEN all_fraud > 0 THEN flagged_fraud::DOUBLE / all_fraud END AS recall\n"
        "FROM (\n" + "\nUNION ALL\n".join(parts) + "\n)"
    )


def _flag_pairs_sql() -> str:
    parts = [
        f"SELECT '{a}' AS flag_a, '{b}' AS flag_b,\n"
        f"  COUNT(*) FILTER (WHERE COALESCE({a}, false) AND COALESCE({b}, false)) AS \"both\",\n"
        f"  COUNT(*) FILTER (WHERE COALESCE({a}, false) AND COALESCE({b}, false) AND COALESCE(is_fraud, false))"
        f" AS both_fraud FROM latest"
        for a, b in combinations(RISK_FLAGS, 2)
    ]
    return (
        LATEST_TRANSACTIONS_CTE
        + 'SELECT flag_a, flag_b, "both", both_fraud, CASE WHEN "both" > 0 THEN both_fraud::DOUBLE / "both" END AS fraud_rate\n'
        "FROM (\n" + "\nUNION ALL\n".join(parts) + "\n)"
    )


DAILY_FRAUD_KPIS_SQL = LATEST_TRANSACTIONS_CTE + """
SELECT CAST(transaction_timestamp AS DATE) AS event_date,
       COUNT(*) AS transactions,
       COUNT(*) FILTER (WHERE is_fraud) AS fraud_transactions,
       CAST(COALESCE(SUM(transaction_amount) FILTER (WHERE is_fraud), 0) AS DECIMAL(28,2)) AS fraud_amount,
       COUNT(*) FILTER (WHERE chargeback_flag) AS chargebacks,
       (COUNT(*) FILTER (WHERE transaction_status = 'approved'))::DOUBLE / COUNT(*) AS approved_share
FROM latest
WHERE transaction_timestamp IS NOT NULL
GROUP BY 1
"""

FRAUD_RATE_BY_CATEGORY_METHOD_SQL = LATEST_TRANSACTIONS_CTE + """
SELECT merchant_category, payment_method, COUNT(*) AS transactions,
       COUNT(*) FILTER (WHERE is_fraud) AS fraud_transactions,
       (COUNT(*) FILTER (WHERE is_fraud))::DOUBLE / COUNT(*) AS fraud_rate
FROM latest
GROUP BY 1, 2
"""

MERCHANT_RISK_PROFILE_SQL = LATEST_TRANSACTIONS_CTE + """
SELECT merchant_id, COUNT(*) AS transactions,
       COUNT(*) FILTER (WHERE is_fraud) AS fraud_transactions,
       COUNT(*) FILTER (WHERE chargeback_flag) AS chargebacks,
       (COUNT(*) FILTER (WHERE is_fraud))::DOUBLE / COUNT(*) AS fraud_rate,
       (COUNT(*) FILTER (WHERE chargeback_flag))::DOUBLE / COUNT(*) AS chargeback_rate,
       CAST(COALESCE(SUM(transaction_amount) FILTER (WHERE is_fraud), 0) AS DECIMAL(28,2)) AS fraud_amount
FROM latest
WHERE merchant_id IS NOT NULL
GROUP BY 1
"""

TOP_MERCHANTS_BY_FRAUD_AMOUNT_SQL = LATEST_TRANSACTIONS_CTE + """
, per_merchant AS (
  SELECT merchant_id, CAST(COALESCE(SUM(transaction_amount), 0) AS DECIMAL(28,2)) AS fraud_amount,
         COUNT(*) AS fraud_transactions
  FROM latest WHERE merchant_id IS NOT NULL AND is_fraud GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY fraud_amount DESC, merchant_id) AS INTEGER) AS rank,
       merchant_id, fraud_amount, fraud_transactions
FROM per_merchant
ORDER BY rank
LIMIT 20
"""

RISK_FLAG_LIFT_SQL = _flag_lift_sql()
RISK_FLAG_PAIRS_SQL = _flag_pairs_sql()

FRAUD_SCORE_DECILES_SQL = LATEST_TRANSACTIONS_CTE + """
SELECT CAST(LEAST(GREATEST(FLOOR(fraud_score / 10) + 1, 1), 10) AS INTEGER) AS decile,
       COUNT(*) AS transactions, COUNT(*) FILTER (WHERE is_fraud) AS fraud_transactions,
       (COUNT(*) FILTER (WHERE is_fraud))::DOUBLE / COUNT(*) AS fraud_rate
FROM latest
WHERE fraud_score IS NOT NULL
GROUP BY 1
"""

SHARED_IP_CUSTOMERS_SQL = LATEST_TRANSACTIONS_CTE + """
SELECT ip_address, COUNT(DISTINCT customer_id) AS customers, COUNT(*) AS transactions,
       COUNT(*) FILTER (WHERE is_fraud) AS fraud_transactions
FROM latest
WHERE ip_address IS NOT NULL AND customer_id IS NOT NULL
GROUP BY 1
HAVING COUNT(DISTINCT customer_id) >= 2
"""

_GEO_MEMBER = (
    "CASE WHEN json_type(ip_geolocation) = 'OBJECT' AND json_type(json_extract(ip_geolocation, '$.{k}')) = 'VARCHAR'"
    " THEN json_extract_string(ip_geolocation, '$.{k}') END"
)

CUSTOMER_FOOTPRINT_SQL = LATEST_TRANSACTIONS_CTE + f"""
SELECT customer_id, COUNT(*) AS transactions, COUNT(DISTINCT device_id) AS devices,
       COUNT(DISTINCT ip_address) AS ips, COUNT(DISTINCT {_GEO_MEMBER.format(k="country")}) AS countries,
       COUNT(*) FILTER (WHERE is_fraud) AS fraud_transactions
FROM latest
WHERE customer_id IS NOT NULL
GROUP BY 1
"""

GEO_MISMATCH_BY_COUNTRY_SQL = LATEST_TRANSACTIONS_CTE + f"""
, located AS (
  SELECT {_GEO_MEMBER.format(k="country")} AS country, {_GEO_MEMBER.format(k="city")} AS city,
         customer_location, is_fraud
  FROM latest
)
SELECT country, COUNT(*) AS transactions,
       COUNT(*) FILTER (WHERE customer_location IS NOT NULL AND city IS NOT NULL) AS compared,
       COUNT(*) FILTER (WHERE customer_location IS NOT NULL AND city IS NOT NULL AND customer_location <> city)
         AS mismatched,
       COUNT(*) FILTER (WHERE is_fraud) AS fraud_transactions
FROM located
GROUP BY 1
"""

VELOCITY_BURSTS_SQL = LATEST_TRANSACTIONS_CTE + """
, counted AS (
  SELECT transaction_key, customer_id, transaction_timestamp, is_fraud,
         COUNT(*) OVER (PARTITION BY customer_id ORDER BY transaction_timestamp
                        RANGE BETWEEN INTERVAL '3599999 microseconds' PRECEDING AND CURRENT ROW) AS count_1h
  FROM latest
  WHERE customer_id IS NOT NULL AND transaction_timestamp IS NOT NULL
)
SELECT transaction_key, customer_id, transaction_timestamp, count_1h, is_fraud FROM counted WHERE count_1h >= 10
"""

EVENT_TO_ARRIVAL_LAG_BY_DAY_SQL = RAW_TRANSACTIONS_CTE + """
, lags AS (
  SELECT CAST(transaction_timestamp AS DATE) AS event_date,
         date_diff('microsecond', transaction_timestamp, received_at) AS lag
  FROM raw_transactions
  WHERE transaction_timestamp IS NOT NULL AND received_at IS NOT NULL
)
SELECT event_date, COUNT(*) AS rows, CAST(SUM(lag) AS DOUBLE) / COUNT(*) / 1e6 AS mean_lag_seconds,
       MAX(lag) / 1e6 AS max_lag_seconds, COUNT(*) FILTER (WHERE lag > 3600000000) AS late_rows
FROM lags
GROUP BY 1
"""

RECOMPUTED_CUSTOMER_ACTIVITY_SQL = LATEST_TRANSACTIONS_CTE + """
SELECT l.transaction_key, l.customer_id, l.transaction_timestamp,
       (SELECT COUNT(*) FROM latest o WHERE o.customer_id = l.customer_id
          AND o.transaction_timestamp >= l.transaction_timestamp - INTERVAL 24 HOUR
          AND o.transaction_timestamp < l.transaction_timestamp) AS computed_count_24h,
       (SELECT COUNT(*) FROM latest o WHERE o.customer_id = l.customer_id
          AND o.transaction_timestamp >= l.transaction_timestamp - INTERVAL 7 DAY
          AND o.transaction_timestamp < l.transaction_timestamp) AS computed_count_7d,
       (SELECT SUM(o.transaction_amount)::DOUBLE / NULLIF(COUNT(o.transaction_amount), 0) FROM latest o
          WHERE o.customer_id = l.customer_id
          AND o.transaction_timestamp >= l.transaction_timestamp - INTERVAL 7 DAY
          AND o.transaction_timestamp < l.transaction_timestamp) AS computed_avg_7d,
       l.transaction_count_last_7d AS reported_count_7d,
       l.average_transaction_amount_last_7d AS reported_avg_7d
FROM latest l
WHERE l.customer_id IS NOT NULL AND l.transaction_timestamp IS NOT NULL
"""
