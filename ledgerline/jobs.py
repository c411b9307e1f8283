"""Job entry points: each takes a session and a folder of input tables.

A folder holds one Parquet table per name (``landing_messages.parquet``,
``topic_feed.parquet`` and so on). Jobs that write tables, checkpoints or
stream state put them in a fresh folder under the cluster's shared
checkpoint folder; see :mod:`ledgerline.session`.

Defaults mirror the operating calendar of the payment feed: the previous
state of a one-step incremental job is the warehouse as of
``PREVIOUS_AS_OF`` and the refresh load time is ``LOAD_TIME`` (naive UTC).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.incremental import require_rows
from ledgerline.plans import analytics, features, history, identity, latest, marts, models, orchestrate, privacy, publish, quality, staging, topic
from ledgerline.plans import landing as upkeep
from ledgerline.plans.raw import parse_landing, raw_transactions, raw_transactions_rejects, rejects_from_parsed
from ledgerline.plans.refresh import (
    PARSED_LANDING,
    RefreshPipeline,
    applied_runs,
    marks_frame,
    multiset_drift,
    replay,
    row_counts_frame,
)
from ledgerline.schema import RAW_COLUMNS, RISK_FLAGS, SUMMARY_VIEW, TABLE_NAMES
from ledgerline.session import work_dir
from ledgerline.sources.tables import read_landing, read_table, table_path, visible_at
from ledgerline.sources.warehouse import Warehouse
from ledgerline.streaming import ingest, monitors

from ledgerline.defaults import GROUP_JOINED_AT, LOAD_TIME, MISSED_RUNS, ORCHESTRATED_RUN_AT, PREVIOUS_AS_OF, REPAIRED_AT, TRIAL_SECRET


def landing(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landing(spark, table_path(data_dir, "landing_messages"))


def stored_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows over the whole landing table, parsed once and checkpointed.

    Several models read the raw table; the checkpoint (in the shared
    checkpoint folder) keeps the JSON parse from running once per reader.
    """
    _ensure_checkpoint_dir(spark)
    return raw_transactions(landing(spark, data_dir)).checkpoint(eager=True)


def _ensure_checkpoint_dir(spark: SparkSession) -> None:
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(work_dir(spark, "checkpoints"))


def as_of(raw: DataFrame, started_at: str) -> DataFrame:
    """Raw rows a refresh started at ``started_at`` would have seen."""
    return visible_at(raw, started_at)


def full_models(raw: DataFrame, load_time: str = LOAD_TIME) -> dict[str, DataFrame]:
    """Every staging and mart table of a full refresh over ``raw``, unwritten."""
    stg_transactions = staging.stg_transactions_full(raw)
    stg_customers = staging.stg_customers_full(raw)
    stg_devices = staging.stg_devices_full(raw)
    dim_customer = marts.dim_customer_full(stg_customers, load_time)
    dim_merchant = marts.dim_merchant_full(stg_transactions)
    return {
        "raw_transactions": raw,
        "stg_transactions": stg_transactions,
        "stg_behavior": staging.stg_behavior_full(raw),
        "stg_customers": stg_customers,
        "stg_devices": stg_devices,
        "stg_merchants": staging.stg_merchants(stg_transactions),
        "dim_customer": dim_customer,
        "dim_device": marts.dim_device_full(stg_devices),
        "dim_merchant": dim_merchant,
        "fct_transactions": marts.fct_transactions_full(stg_transactions, dim_customer, dim_merchant),
    }


def _write_version(spark: SparkSession, job: str, name: str, df: DataFrame) -> DataFrame:
    """Write a job's result as a new table version and return the stored rows."""
    warehouse = Warehouse(spark, work_dir(spark, job), database_prefix=f"{job}_", register=False)
    return warehouse.replace(name, df)


# ------------------------------------------------------------------ raw layer


def raw_transactions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the 48-column raw table with every landed message, and the rejects table with what fails its cast."""
    # One pass parses and writes everything; what failed its cast lies in a folder of its own.
    parsed = parse_landing(landing(spark, data_dir)).withColumn("has_rejects", F.size("rejected") > 0)
    warehouse = Warehouse(spark, work_dir(spark, "raw"), register=False)
    stored = warehouse.replace("raw_transactions", parsed, partition_by=["has_rejects"])
    warehouse.replace("raw_transactions_rejects", rejects_from_parsed(stored.where("has_rejects")))
    return stored.where("not has_rejects").select(*RAW_COLUMNS)


def raw_transactions_rejects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed value that cannot be cast to its column type."""
    return raw_transactions_rejects(landing(spark, data_dir))


def landing_gate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the whole landing table; fail when it is empty."""
    n = require_rows(landing(spark, data_dir))
    return spark.range(1).select(F.lit(n).cast("bigint").alias("landing_rows"))


# ---------------------------------------------------------------- full builds


def _full(spark: SparkSession, data_dir: str, name: str, load_time: str = LOAD_TIME) -> DataFrame:
    """Replace one table with its full build over the whole landing table; returns the stored rows."""
    return _write_version(spark, "full-build", name, full_models(stored_raw(spark, data_dir), load_time)[name])


def stg_transactions_full_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged transaction and risk columns of every raw row (full refresh, no key check)."""
    return _full(spark, data_dir, "stg_transactions")


def stg_behavior_full_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged behaviour signals of every raw row, as the sender reported them (full refresh)."""
    return _full(spark, data_dir, "stg_behavior")


def stg_customers_full_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest-arrived profile per exact customer id text (full refresh)."""
    return _full(spark, data_dir, "stg_customers")


def stg_devices_full_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest-arrived device and network attributes per exact device id text (full refresh)."""
    return _full(spark, data_dir, "stg_devices")


def stg_merchants_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct (merchant id, category) pair of the staged transactions."""
    return _full(spark, data_dir, "stg_merchants")


def dim_customer_full_job(spark: SparkSession, data_dir: str, load_time: str = LOAD_TIME) -> DataFrame:
    """Customer dimension with numeric keys and load audit columns (full refresh)."""
    return _full(spark, data_dir, "dim_customer", load_time)


def dim_device_full_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device dimension from the staged devices (full refresh)."""
    return _full(spark, data_dir, "dim_device")


def dim_merchant_full_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchant dimension: distinct merchant and category pairs (full refresh)."""
    return _full(spark, data_dir, "dim_merchant")


def fct_transactions_full_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction fact with customer and merchant keys looked up in the dimensions (full refresh)."""
    return _full(spark, data_dir, "fct_transactions")


def customer_fraud_summary_true_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud summary counting each staged transaction once (no fan-out)."""
    models = full_models(stored_raw(spark, data_dir))
    return marts.customer_fraud_summary_true_counts(models["dim_customer"], models["stg_transactions"])


# ------------------------------------------------------- stored full refresh


def full_refresh(
    spark: SparkSession, data_dir: str, load_time: str = LOAD_TIME, count: bool = False
) -> tuple[RefreshPipeline, dict[str, int]]:
    """Run the gate, then rebuild and write every layer from the whole landing table."""
    warehouse = Warehouse(spark, work_dir(spark, "full-refresh"))
    pipeline = RefreshPipeline(spark, warehouse)
    report = pipeline.full_refresh(landing(spark, data_dir), None, load_time, count=count)
    return pipeline, report.row_counts


def customer_fraud_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: per-customer fraud summary after a full refresh, read through its view."""
    pipeline, _ = full_refresh(spark, data_dir)
    return pipeline.summary()


def full_refresh_all_layers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild every layer and report each table's row count."""
    pipeline, counts = full_refresh(spark, data_dir, count=True)
    pipeline.summary()
    rows = [(name, counts[name]) for name in [*TABLE_NAMES, SUMMARY_VIEW]]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


# --------------------------------------------------- one incremental step


def _previous_and_current(spark: SparkSession, data_dir: str, previous_as_of: str):
    raw = stored_raw(spark, data_dir)
    before = full_models(as_of(raw, previous_as_of), previous_as_of)
    return raw, before


def _staging_incremental(spark: SparkSession, data_dir: str, name: str, previous_as_of: str) -> DataFrame:
    raw, before = _previous_and_current(spark, data_dir, previous_as_of)
    step = {
        "stg_transactions": staging.stg_transactions_incremental,
        "stg_behavior": staging.stg_behavior_incremental,
        "stg_customers": staging.stg_customers_incremental,
        "stg_devices": staging.stg_devices_incremental,
    }[name]
    return _write_version(spark, f"{name}-incremental", name, step(raw, before[name]))


def stg_transactions_incremental_job(spark: SparkSession, data_dir: str, previous_as_of: str = PREVIOUS_AS_OF):
    """One incremental run of the staged transactions from the state as of ``previous_as_of``, written as a new version."""
    return _staging_incremental(spark, data_dir, "stg_transactions", previous_as_of)


def stg_behavior_incremental_job(spark: SparkSession, data_dir: str, previous_as_of: str = PREVIOUS_AS_OF):
    """One incremental run of the staged behaviour signals, written as a new version."""
    return _staging_incremental(spark, data_dir, "stg_behavior", previous_as_of)


def stg_customers_incremental_job(spark: SparkSession, data_dir: str, previous_as_of: str = PREVIOUS_AS_OF):
    """One incremental run of the staged customers (latest per key of the batch, merged), written as a new version."""
    return _staging_incremental(spark, data_dir, "stg_customers", previous_as_of)


def stg_devices_incremental_job(spark: SparkSession, data_dir: str, previous_as_of: str = PREVIOUS_AS_OF):
    """One incremental run of the staged devices (latest per key of the batch, merged), written as a new version."""
    return _staging_incremental(spark, data_dir, "stg_devices", previous_as_of)


def _incremental_marts(
    spark: SparkSession, data_dir: str, previous_as_of: str, load_time: str, null_safe: bool = False
) -> dict[str, DataFrame]:
    raw, before = _previous_and_current(spark, data_dir, previous_as_of)
    stg_txn = staging.stg_transactions_incremental(raw, before["stg_transactions"])
    stg_customers = staging.stg_customers_incremental(raw, before["stg_customers"])
    stg_devices = staging.stg_devices_incremental(raw, before["stg_devices"])
    dim_customer = marts.dim_customer_scd1(before["dim_customer"], stg_customers, load_time, null_safe)
    dim_merchant = marts.dim_merchant_insert_new(before["dim_merchant"], stg_txn)
    return {
        "before": before,
        "stg_transactions": stg_txn,
        "stg_devices": stg_devices,
        "dim_customer": dim_customer,
        "dim_merchant": dim_merchant,
    }


def dim_customer_scd1_job(
    spark: SparkSession, data_dir: str, previous_as_of: str = PREVIOUS_AS_OF, load_time: str = LOAD_TIME
) -> DataFrame:
    """Type-1 customer refresh: only new or changed customers are rewritten."""
    models = _incremental_marts(spark, data_dir, previous_as_of, load_time)
    return _write_version(spark, "dim-customer-scd1", "dim_customer", models["dim_customer"])


def dim_customer_scd1_null_safe_job(
    spark: SparkSession, data_dir: str, previous_as_of: str = PREVIOUS_AS_OF, load_time: str = LOAD_TIME
) -> DataFrame:
    """Type-1 customer refresh that also sees changes to or from NULL."""
    models = _incremental_marts(spark, data_dir, previous_as_of, load_time, null_safe=True)
    return _write_version(spark, "dim-customer-scd1-null-safe", "dim_customer", models["dim_customer"])


def _append_job(spark: SparkSession, job: str, name: str, previous: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Store ``previous`` as a table, append ``new_rows`` to it and return the stored table."""
    warehouse = Warehouse(spark, work_dir(spark, job), register=False)
    warehouse.replace(name, previous)
    return warehouse.append(name, new_rows)


def dim_device_insert_new_job(spark: SparkSession, data_dir: str, previous_as_of: str = PREVIOUS_AS_OF) -> DataFrame:
    """Insert-only device refresh: unseen devices are appended, stored ones never change."""
    raw, before = _previous_and_current(spark, data_dir, previous_as_of)
    source = staging.stg_devices_incremental(raw, before["stg_devices"])
    previous = before["dim_device"]
    return _append_job(spark, "dim-device-insert", "dim_device", previous, marts.dim_device_new_rows(previous, source))


def _dim_merchant_insert(spark: SparkSession, data_dir: str, previous_as_of: str, null_aware: bool) -> DataFrame:
    raw, before = _previous_and_current(spark, data_dir, previous_as_of)
    source = staging.stg_transactions_incremental(raw, before["stg_transactions"])
    previous = before["dim_merchant"]
    new_rows = marts.dim_merchant_new_rows(previous, source, null_aware=null_aware)
    return _append_job(spark, "dim-merchant-insert", "dim_merchant", previous, new_rows)


def dim_merchant_insert_new_job(spark: SparkSession, data_dir: str, previous_as_of: str = PREVIOUS_AS_OF):
    """Insert-only merchant refresh: pairs of merchant ids not yet present are appended."""
    return _dim_merchant_insert(spark, data_dir, previous_as_of, null_aware=False)


def dim_merchant_insert_new_null_aware_job(spark: SparkSession, data_dir: str, previous_as_of: str = PREVIOUS_AS_OF):
    """The merchant insert under SQL NOT IN semantics (a stored NULL id blocks all inserts)."""
    return _dim_merchant_insert(spark, data_dir, previous_as_of, null_aware=True)


def _insert_facts(spark: SparkSession, models: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Store the dimensions, then append to the stored facts; returns customers, and facts before and after."""
    warehouse = Warehouse(spark, work_dir(spark, "fct-insert"), register=False)
    dim_customer = warehouse.replace("dim_customer", models["dim_customer"])
    dim_merchant = warehouse.replace("dim_merchant", models["dim_merchant"])
    previous = warehouse.replace("fct_transactions", models["before"]["fct_transactions"])
    new_rows = marts.fct_new_rows(previous, models["stg_transactions"], dim_customer, dim_merchant)
    return dim_customer, previous, warehouse.append("fct_transactions", new_rows)


def fct_transactions_insert_new_job(
    spark: SparkSession, data_dir: str, previous_as_of: str = PREVIOUS_AS_OF, load_time: str = LOAD_TIME
) -> DataFrame:
    """Insert-only fact refresh; dimensions are written before the fact reads them."""
    return _insert_facts(spark, _incremental_marts(spark, data_dir, previous_as_of, load_time))[-1]


def publish_fraud_summary_changes_job(
    spark: SparkSession, data_dir: str, previous_as_of: str = PREVIOUS_AS_OF, load_time: str = LOAD_TIME
) -> DataFrame:
    """Send the fraud summaries that one incremental refresh changed, as JSON keyed by customer; returns them."""
    models = _incremental_marts(spark, data_dir, previous_as_of, load_time)
    dim_customer, before, after = _insert_facts(spark, models)
    changes = marts.fraud_summary_changes((models["before"]["dim_customer"], before), (dim_customer, after))
    changes = _write_version(spark, "summary-changes", "fraud_summary_changes", changes)
    publish.write_records(publish.changes_as_json(changes), work_dir(spark, "outgoing-summaries"))
    return changes


def rebuild_marts_from_staging_job(
    spark: SparkSession, data_dir: str, previous_as_of: str = PREVIOUS_AS_OF, load_time: str = LOAD_TIME
) -> DataFrame:
    """Replace the marts layer alone from staging as one incremental run leaves it; returns the summary."""
    raw, before = _previous_and_current(spark, data_dir, previous_as_of)
    warehouse = Warehouse(spark, work_dir(spark, "marts-rebuild"), database_prefix="rebuilt_")
    for name in ("stg_transactions", "stg_customers", "stg_devices"):
        warehouse.replace(name, staging.STEP_BUILDERS[name](before[name], staging.new_arrivals(raw, before[name])))
    pipeline = RefreshPipeline(spark, warehouse)
    pipeline.rebuild_marts(load_time)
    return pipeline.summary()


# -------------------------------------------------------------- run replay


_REPLAYS: dict[tuple, tuple[RefreshPipeline, list]] = {}


def _content(df: DataFrame) -> tuple:
    """Row count and an order-free hash sum: changes when any row does."""
    return tuple(df.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))).first())


def replay_logged_runs(spark: SparkSession, data_dir: str):
    """Replay the logged refresh runs into a fresh warehouse; returns pipeline and reports.

    The replayed tables belong to this replay alone and have no catalog names,
    so other refreshes can't change them. Reports over the same landing rows
    and runs share one replay.
    """
    rows, log = landing(spark, data_dir), read_table(spark, data_dir, "refresh_runs")
    key = (spark.sparkContext.applicationId, data_dir, _content(rows), _content(log))
    if key not in _REPLAYS:
        warehouse = Warehouse(spark, work_dir(spark, "replay"), register=False)
        _REPLAYS[key] = replay(spark, rows, applied_runs(log), warehouse)
    return _REPLAYS[key]


def replay_refresh_runs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fraud summary the last logged run leaves behind."""
    pipeline, _ = replay_logged_runs(spark, data_dir)
    return pipeline.summary()


def refresh_row_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of every table after each replayed refresh run."""
    _, reports = replay_logged_runs(spark, data_dir)
    return row_counts_frame(spark, reports)


def high_water_marks_by_run_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The high-water mark each replayed run used per staging table, and the raw rows past it."""
    _, reports = replay_logged_runs(spark, data_dir)
    return marks_frame(spark, reports)


def refresh_drift_by_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the replayed tables with one full refresh at the last run's start."""
    pipeline, reports = replay_logged_runs(spark, data_dir)
    last = reports[-1].started_at
    full_wh = Warehouse(spark, work_dir(spark, "drift-full"), database_prefix="full_", register=False)
    full = RefreshPipeline(spark, full_wh)
    full.full_refresh(pipeline.warehouse.read(PARSED_LANDING), last, last, count=False)
    frames = []
    for name in TABLE_NAMES:
        drift = multiset_drift(pipeline.table(name), full.table(name))
        frames.append(
            drift.select(
                F.lit(name).alias("table_name"),
                F.col("left_rows").alias("replay_rows"),
                F.col("right_rows").alias("full_rows"),
                F.col("only_left").alias("only_in_replay"),
                F.col("only_right").alias("only_in_full"),
            )
        )
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


# ------------------------------------------------- current transactions


def latest_transactions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per transaction key: the latest landed version."""
    return latest.latest_transactions(raw_transactions(landing(spark, data_dir)))


def _on_latest(report, *columns: str):
    """A job that runs a report over these columns of the current transactions."""

    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return report(latest.latest_transactions(raw_transactions(landing(spark, data_dir)), columns))

    job.__name__ = f"{report.__name__}_job"
    job.__doc__ = report.__doc__
    return job


def _on_raw(report):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return report(raw_transactions(landing(spark, data_dir)))

    job.__name__ = f"{report.__name__}_job"
    job.__doc__ = report.__doc__
    return job


def _on_landing(report):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return report(landing(spark, data_dir))

    job.__name__ = f"{report.__name__}_job"
    job.__doc__ = report.__doc__
    return job


daily_fraud_kpis_job = _on_latest(
    analytics.daily_fraud_kpis,
    "transaction_timestamp", "transaction_amount", "transaction_status", "is_fraud", "chargeback_flag",
)
fraud_rate_by_category_method_job = _on_latest(
    analytics.fraud_rate_by_category_method,
    "merchant_category", "payment_method", "is_fraud",
)
merchant_risk_profile_job = _on_latest(
    analytics.merchant_risk_profile,
    "merchant_id", "transaction_amount", "is_fraud", "chargeback_flag",
)
top_merchants_by_fraud_amount_job = _on_latest(
    analytics.top_merchants_by_fraud_amount,
    "merchant_id", "transaction_amount", "is_fraud",
)
risk_flag_lift_job = _on_latest(analytics.risk_flag_lift, "is_fraud", *RISK_FLAGS)
risk_flag_pairs_job = _on_latest(analytics.risk_flag_pairs, "is_fraud", *RISK_FLAGS)
fraud_score_deciles_job = _on_latest(analytics.fraud_score_deciles, "fraud_score", "is_fraud")
recomputed_customer_activity_job = _on_latest(
    analytics.recomputed_customer_activity,
    "customer_id", "transaction_timestamp", "transaction_amount", "transaction_count_last_7d", "average_transaction_amount_last_7d",
)
shared_ip_customers_job = _on_latest(analytics.shared_ip_customers, "ip_address", "customer_id", "is_fraud")
customer_footprint_job = _on_latest(
    analytics.customer_footprint,
    "customer_id", "device_id", "ip_address", "ip_geolocation", "is_fraud",
)
geo_mismatch_by_country_job = _on_latest(
    analytics.geo_mismatch_by_country,
    "ip_geolocation", "customer_location", "is_fraud",
)
velocity_bursts_job = _on_latest(analytics.velocity_bursts, "customer_id", "transaction_timestamp", "is_fraud")
approx_distinct_customers_by_merchant_day_job = _on_latest(
    analytics.approx_distinct_customers_by_merchant_day,
    "merchant_id", "customer_id", "transaction_timestamp",
)
approx_amount_quantiles_by_category_job = _on_latest(
    analytics.approx_amount_quantiles_by_category,
    "merchant_category", "transaction_amount",
)
amount_anomaly_scores_job = _on_latest(
    models.amount_anomaly_scores,
    "customer_id", "merchant_id", "transaction_amount", "payment_method",
)

approx_arrival_lag_quantiles_job = _on_raw(analytics.approx_arrival_lag_quantiles)
event_to_arrival_lag_by_day_job = _on_raw(analytics.event_to_arrival_lag_by_day)
enum_value_audit_job = _on_raw(quality.enum_value_audit)
customer_scd2_history_job = _on_raw(history.customer_scd2_history)
device_scd2_history_job = _on_raw(history.device_scd2_history)

payload_field_profile_job = _on_landing(quality.payload_field_profile)
unknown_payload_keys_job = _on_landing(quality.unknown_payload_keys)
landing_document_kinds_job = _on_landing(quality.landing_document_kinds)
duplicate_transaction_ids_job = _on_landing(quality.duplicate_transaction_ids)
out_of_order_arrivals_job = _on_landing(quality.out_of_order_arrivals)
arrival_bursts_job = _on_landing(quality.arrival_bursts)


def shared_identity_clusters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers grouped into clusters linked through shared devices or IP addresses."""
    _ensure_checkpoint_dir(spark)
    rows = latest.latest_transactions(raw_transactions(landing(spark, data_dir)), ["customer_id", "device_id", "ip_address", "is_fraud"])
    return identity.shared_identity_clusters(rows.checkpoint())


def fraud_exposure_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers by how closely shared devices and IP addresses tie them to known fraud."""
    _ensure_checkpoint_dir(spark)
    rows = latest.latest_transactions(raw_transactions(landing(spark, data_dir)), ["customer_id", "device_id", "ip_address", "is_fraud"])
    return identity.fraud_exposure(rows.checkpoint())


def pseudonymised_transactions_job(spark: SparkSession, data_dir: str, secret: str = TRIAL_SECRET) -> DataFrame:
    """Current transactions for analysts, with keyed tokens in place of customers, e-mail addresses, devices and IP addresses."""
    return privacy.pseudonymised_transactions(raw_transactions(landing(spark, data_dir)), secret)


def point_in_time_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training table for fraud models: what was known of each transaction's customer when it was made."""
    _ensure_checkpoint_dir(spark)
    rows = latest.latest_transactions(raw_transactions(landing(spark, data_dir)), features.FEATURE_INPUTS)
    return features.point_in_time_features(rows.checkpoint())


fraud_label_maturation_job = _on_raw(features.fraud_label_maturation)


def fraud_classifier_job(spark: SparkSession, data_dir: str, cutoff: str = "2026-03-22") -> DataFrame:
    """Fraud probability for every transaction on or after ``cutoff``, learned from earlier ones."""
    _ensure_checkpoint_dir(spark)
    rows = latest.latest_raw_rows(raw_transactions(landing(spark, data_dir))).checkpoint()
    return models.fraud_classifier(rows, cutoff)


def customer_segments_job(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Customers clustered by spending, channel and risk behaviour."""
    _ensure_checkpoint_dir(spark)
    rows = latest.latest_raw_rows(raw_transactions(landing(spark, data_dir))).checkpoint()
    return models.customer_segments(rows, k)


# ------------------------------------------------------- model audits


def unmatched_fact_lookups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged rows whose customer or merchant id finds no dimension row."""
    m = full_models(stored_raw(spark, data_dir))
    return quality.unmatched_fact_lookups(m["stg_transactions"], m["dim_customer"], m["dim_merchant"])


def merchant_category_conflicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchants staged under several categories and the fact rows this multiplies."""
    m = full_models(stored_raw(spark, data_dir))
    return quality.merchant_category_conflicts(m["stg_transactions"], m["fct_transactions"])


def customer_key_collisions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric customer keys held by several dimension rows, with their id spellings."""
    m = full_models(stored_raw(spark, data_dir))
    return quality.customer_key_collisions(m["dim_customer"], m["stg_customers"])


def publish_transactions_as_json_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged transactions serialised as unkeyed JSON messages, written to an outgoing folder."""
    records = publish.transactions_as_json(_full(spark, data_dir, "stg_transactions"))
    out = work_dir(spark, "outgoing-transactions")
    publish.write_records(records, out)
    return spark.read.parquet(out)


# ------------------------------------------------------------- the topic


def _topic(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "topic_feed")


def _positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "consumer_positions")


def decode_messages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every retained topic record decoded to text and classified by JSON kind."""
    return topic.decode_messages(_topic(spark, data_dir))


def take_next_batch_job(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The next ``n`` unread topic records one ingest run may consume."""
    return topic.take_next_batch(_topic(spark, data_dir), _positions(spark, data_dir), n)


def unread_backlog_by_partition_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each consumer group resumes per partition and how many records wait."""
    return topic.unread_backlog_by_partition(_topic(spark, data_dir), _positions(spark, data_dir))


def quarantine_bad_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unread records that cannot be landed, written to the rejects table with their reason."""
    bad = topic.quarantine_bad_records(_topic(spark, data_dir), _positions(spark, data_dir))
    return _write_version(spark, "topic-rejects", "landing_rejects", bad)


def landing_topic_reconciliation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per partition: records the main consumer passed and how many reached landing."""
    return topic.landing_topic_reconciliation(_topic(spark, data_dir), _positions(spark, data_dir), landing(spark, data_dir))


def repair_lost_landings_job(spark: SparkSession, data_dir: str, repaired_at: str = REPAIRED_AT) -> DataFrame:
    """Append the records that the main consumer passed but never stored to the landing table; returns them."""
    rows = upkeep.repaired_landings(_topic(spark, data_dir), _positions(spark, data_dir), landing(spark, data_dir), repaired_at)
    # An append is a folder of its own, which readers of landing add to the table they have.
    return _write_version(spark, "landing-repair", "landing_messages", rows)


def landing_without_redeliveries_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the landing table as a new version without the copies of a message that landed late."""
    _ensure_checkpoint_dir(spark)
    rows = landing(spark, data_dir)
    return _write_version(spark, "landing-cleaned", "landing_messages", upkeep.without_redeliveries(rows, upkeep.transaction_copies(rows).checkpoint()))


def landing_rejects_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that can't be landed, per partition, day and reason."""
    return upkeep.landing_rejects_summary(_topic(spark, data_dir))


# ---------------------------------------------------------- streaming


def _topic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.read_file_stream(spark, table_path(data_dir, "topic_feed"), ingest.TOPIC_SCHEMA)


def _landing_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.read_file_stream(spark, table_path(data_dir, "landing_messages"), ingest.LANDING_SCHEMA)


def stream_topic_to_landing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the unread topic backlog into the landing table, each record once."""
    return ingest.stream_topic_to_landing(
        spark, _topic_stream(spark, data_dir), _positions(spark, data_dir), work_dir(spark, "topic-ingest")
    )


def stream_flatten_landing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten landed rows as a stream into the raw table (rejects quarantined); returns the raw rows."""
    return monitors.stream_flatten_landing(spark, _landing_stream(spark, data_dir), work_dir(spark, "flatten"))


def streaming_fraud_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic and write an alert per fraud-labelled or blacklisted record; returns the alerts."""
    return monitors.streaming_fraud_alerts(spark, _topic_stream(spark, data_dir), work_dir(spark, "alerts"))


def streaming_dedup_transactions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic keeping the earliest record per transaction key; returns the kept records."""
    return monitors.streaming_dedup_transactions(spark, _topic_stream(spark, data_dir), work_dir(spark, "dedup"))


def streaming_hourly_topic_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic keeping per-hour record, valid-object and fraud counts current."""
    return monitors.streaming_hourly_topic_counts(spark, _topic_stream(spark, data_dir), work_dir(spark, "hourly"))


def streaming_windowed_fraud_with_watermark_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ten-minute fraud-count windows closed by a watermark; returns the closed windows."""
    return monitors.streaming_windowed_fraud_with_watermark(
        spark, _topic_stream(spark, data_dir), work_dir(spark, "windowed")
    )


def stream_to_marts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the topic's unread records and refresh every layer on each micro-batch; returns the summary."""
    live = monitors.stream_topic_to_marts(
        spark, _topic_stream(spark, data_dir), _positions(spark, data_dir), landing(spark, data_dir), work_dir(spark, "live-marts")
    )
    return live.summary()


def stream_from_topic_end_job(
    spark: SparkSession, data_dir: str, group_id: str = "landing_backfill", joined_at: str = GROUP_JOINED_AT, start: str = "latest"
) -> DataFrame:
    """A consumer group joins the running topic at its stored positions, or at the end where it has none, and lands what follows."""
    return ingest.join_topic(
        spark, _topic_stream(spark, data_dir), _topic(spark, data_dir), _positions(spark, data_dir), work_dir(spark, "topic-join"), group_id, joined_at, start
    )


def catch_up_missed_runs_job(spark: SparkSession, data_dir: str, missed: Sequence[str] = MISSED_RUNS) -> DataFrame:
    """One orchestrated run per missed day, each going on from the last one's positions and tables."""
    return orchestrate.catch_up(
        spark, landing(spark, data_dir), _topic(spark, data_dir), _positions(spark, data_dir), work_dir(spark, "catch-up"), list(missed), LOAD_TIME
    )


def orchestrated_ingest_and_refresh_job(
    spark: SparkSession, data_dir: str, n: int = 100, started_at: str = ORCHESTRATED_RUN_AT
) -> DataFrame:
    """One orchestrated run: ingest at most n records, gate, refresh every layer incrementally."""
    return orchestrate.ingest_and_refresh(
        spark,
        landing(spark, data_dir),
        _topic(spark, data_dir),
        _positions(spark, data_dir),
        work_dir(spark, "orchestrated"),
        n=n,
        started_at=started_at,
        previous_load_time=LOAD_TIME,
    )
