"""Streaming monitors on the payment topic and continuous jobs on the landing table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.casts import as_timestamp
from ledgerline.functions.json import json_kind, parse_payload, payload_value
from ledgerline.plans.latest import transaction_key
from ledgerline.plans.raw import parse_landing, raw_from_parsed, rejects_from_parsed
from ledgerline.plans.refresh import RefreshPipeline
from ledgerline.plans.topic import RECORD_KEY, decoded_text, distinct_records
from ledgerline.schema import PAYLOAD_FIELDS, RAW_COLUMNS
from ledgerline.sources.warehouse import Warehouse
from ledgerline.streaming.ingest import land_topic_batch, run_available, stored_before, stored_keys_before, write_batch


def _valid_objects(records: DataFrame) -> DataFrame:
    """Records whose value is UTF-8 text holding one JSON object, with that text."""
    text = decoded_text(F.col("value"))
    return records.withColumn("message", text).where(json_kind(F.col("message")) == "object")


def _json_true(text: Column) -> Column:
    """A flag sent as JSON true or as the text 'true' in any letter case."""
    return F.coalesce(F.lower(text) == "true", F.lit(False))


def _fresh(batch: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Distinct records of a micro-batch that no earlier micro-batch stored at ``path``."""
    seen = stored_keys_before(batch.sparkSession, [path], batch_id, batch)
    return distinct_records(batch).join(seen, RECORD_KEY, "left_anti")


# ------------------------------------------------------------ fraud alerts


def fraud_alerts(records: DataFrame) -> DataFrame:
    """Alerts for records carrying a fraud label or an external blacklist hit."""
    objects = _valid_objects(records)
    p = parse_payload(F.col("message"))
    fields = objects.select(
        *RECORD_KEY,
        "timestamp",
        payload_value(p, "transaction_id").alias("transaction_id"),
        payload_value(p, "customer_id").alias("customer_id"),
        payload_value(p, "fraud_score").try_cast("decimal(18,2)").alias("fraud_score"),
        _json_true(p["is_fraud"]).alias("is_fraud"),
        _json_true(p["external_blacklist_flag"]).alias("blacklisted"),
    )
    return fields.where(F.col("is_fraud") | F.col("blacklisted")).select(
        *RECORD_KEY, "transaction_id", "customer_id", "fraud_score", "is_fraud", "blacklisted", "timestamp"
    )


def streaming_fraud_alerts(spark: SparkSession, topic_stream: DataFrame, out_dir: str) -> DataFrame:
    """Write an alert per alerting record as micro-batches arrive; a restart repeats none."""
    path = f"{out_dir}/alerts"

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(fraud_alerts(_fresh(batch, path, batch_id)), path, batch_id)

    run_available(topic_stream.writeStream.foreachBatch(handle), f"{out_dir}/_checkpoints/alerts")
    schema = (
        "topic string, partition int, offset bigint, transaction_id string, customer_id string, "
        "fraud_score decimal(18,2), is_fraud boolean, blacklisted boolean, timestamp timestamp"
    )
    return stored_before(spark, path, 1 << 62, schema)


# --------------------------------------------------- first record per key


def earliest_per_transaction(records: DataFrame) -> DataFrame:
    """The earliest record per transaction key (produce time, then partition, then offset)."""
    objects = _valid_objects(records).withColumn(
        "transaction_key", transaction_key(payload_value(parse_payload(F.col("message")), "transaction_id"))
    )
    objects = objects.where(F.col("transaction_key").isNotNull() & (F.col("transaction_key") != ""))
    order = F.struct("timestamp", "partition", "offset")
    picked = objects.groupBy("transaction_key").agg(
        F.min_by(F.struct("topic", "partition", "offset", "timestamp", "message"), order).alias("r")
    )
    return picked.select("transaction_key", "r.*")


def streaming_dedup_transactions(
    spark: SparkSession, topic_stream: DataFrame, out_dir: str, repeats_for: str = "30 days"
) -> DataFrame:
    """Keep the first record of each transaction.

    Each micro-batch contributes its own earliest record per key, unless an
    earlier micro-batch already had one as early; the result keeps the earliest
    of these, so records arriving out of order still resolve.

    What is remembered is a key and the time of its earliest record, and only as
    long as it can be repeated: ``repeats_for`` after the newest record. Every
    micro-batch writes that state anew and reads the one before it alone, so
    older states may be removed at any time.
    """
    path, states = f"{out_dir}/dedup_candidates", f"{out_dir}/dedup_state"
    schema = "transaction_key string, topic string, partition int, offset bigint, timestamp timestamp, message string"
    record = F.struct("timestamp", "partition", "offset")

    def handle(batch: DataFrame, batch_id: int) -> None:
        candidates = earliest_per_transaction(distinct_records(batch)).persist()
        state = "transaction_key string, held struct<timestamp: timestamp, partition: int, offset: bigint>"
        held = stored_before(spark, states, batch_id, state, batch_id - 1)
        try:
            fresh = candidates.join(held, "transaction_key", "left").where(F.col("held").isNull() | (record < F.col("held")))
            write_batch(fresh.drop("held"), path, batch_id)
            every = held.unionByName(candidates.select("transaction_key", record.alias("held")))
            newest = every.agg(F.max("held.timestamp")).first()[0]
            alive = every.where(F.col("held.timestamp") >= F.lit(newest) - F.expr(f"INTERVAL {repeats_for}"))
            write_batch(alive.groupBy("transaction_key").agg(F.min("held").alias("held")), states, batch_id)
        finally:
            candidates.unpersist()

    run_available(topic_stream.writeStream.foreachBatch(handle), f"{out_dir}/_checkpoints/dedup")
    candidates = stored_before(spark, path, 1 << 62, schema)
    best = candidates.groupBy("transaction_key").agg(
        F.min_by(F.struct("topic", "partition", "offset", "timestamp", "message"), record).alias("r")
    )
    return best.select("transaction_key", "r.*")


# ------------------------------------------------------ hourly counts


def hourly_counts(records: DataFrame) -> DataFrame:
    flagged = records.withColumn("message", decoded_text(F.col("value"))).withColumn(
        "is_object", F.coalesce(json_kind(F.col("message")) == "object", F.lit(False))
    )
    fraud = flagged["is_object"] & _json_true(parse_payload(F.col("message"))["is_fraud"])
    return flagged.groupBy(F.timestamp_seconds(F.floor(F.unix_seconds("timestamp") / 3600) * 3600).alias("hour")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("is_object"), 1)).alias("valid_objects"),
        F.count(F.when(fraud, 1)).alias("fraud_labels"),
    )


def streaming_hourly_topic_counts(spark: SparkSession, topic_stream: DataFrame, out_dir: str) -> DataFrame:
    """Per-hour record, valid-object and fraud counts, late records included.

    Each micro-batch stores the keys it counted and its partial counts per
    hour; the running result sums the partials, so an hour already reported
    is simply updated when a late record arrives.
    """
    keys_path, counts_path = f"{out_dir}/counted_keys", f"{out_dir}/hourly_partials"

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = _fresh(batch, keys_path, batch_id).persist()
        try:
            write_batch(fresh.select(*RECORD_KEY), keys_path, batch_id)
            write_batch(hourly_counts(fresh), counts_path, batch_id)
        finally:
            fresh.unpersist()

    run_available(topic_stream.writeStream.foreachBatch(handle), f"{out_dir}/_checkpoints/hourly")
    partials = stored_before(
        spark, counts_path, 1 << 62, "hour timestamp, records bigint, valid_objects bigint, fraud_labels bigint"
    )
    return partials.groupBy("hour").agg(
        F.sum("records").cast("bigint").alias("records"),
        F.sum("valid_objects").cast("bigint").alias("valid_objects"),
        F.sum("fraud_labels").cast("bigint").alias("fraud_labels"),
    )


# ------------------------------------------------ event-time windows


def windowed_fraud(records: DataFrame, lateness: str = "30 minutes", width: str = "10 minutes") -> DataFrame:
    """Ten-minute event-time windows of fraud counts, closed after a lateness allowance.

    The event time is the payload's own; a record without a readable one, or
    with one after its produce time, counts at its produce time, so a wrong
    clock can't close windows early.
    State is kept per open window only: the watermark closes a window once
    no record can still count for it, and records later than that are dropped.
    Copies of a record carry the same time, so duplicates are dropped within
    the same allowance.
    """
    needed = [f for f in PAYLOAD_FIELDS if f.key in ("timestamp", "is_fraud")]
    read = records.withColumn("message", decoded_text(F.col("value"))).select(
        *RECORD_KEY,
        "timestamp",
        F.coalesce(json_kind(F.col("message")) == "object", F.lit(False)).alias("is_object"),
        parse_payload(F.col("message"), needed).alias("p"),
    )
    happened = F.when(F.col("is_object"), as_timestamp(F.col("p")["timestamp"]).cast("timestamp"))
    timed = read.withColumn("event_time", F.least(happened, F.col("timestamp")))
    flagged = timed.withWatermark("event_time", lateness).dropDuplicatesWithinWatermark(RECORD_KEY)
    fraud = F.col("is_object") & _json_true(F.col("p")["is_fraud"])
    counted = flagged.groupBy(F.window("event_time", width).alias("w")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("is_object"), 1)).alias("valid_objects"),
        F.count(F.when(fraud, 1)).alias("fraud_labels"),
    )
    return counted.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "records", "valid_objects", "fraud_labels"
    )


def streaming_windowed_fraud_with_watermark(
    spark: SparkSession, topic_stream: DataFrame, out_dir: str, lateness: str = "30 minutes"
) -> DataFrame:
    """Append each closed window to a Parquet sink (exactly-once through the checkpoint)."""
    path = f"{out_dir}/windowed_fraud"
    writer = windowed_fraud(topic_stream, lateness).writeStream.outputMode("append").format("parquet").option("path", path)
    run_available(writer, f"{out_dir}/_checkpoints/windowed")
    return spark.read.schema(
        "window_start timestamp, window_end timestamp, records bigint, valid_objects bigint, fraud_labels bigint"
    ).parquet(path)


# ------------------------------------------- continuous flatten of landing


def stream_flatten_landing(spark: SparkSession, landing_stream: DataFrame, out_dir: str) -> DataFrame:
    """Flatten landed rows as they arrive, appending typed rows and quarantining bad values.

    Each micro-batch is parsed once; its good rows go to the raw table and
    its uncastable values to the rejects table, both keyed by micro-batch so
    that a restart neither loses nor repeats a row.
    """
    raw_path, rejects_path = f"{out_dir}/raw_transactions", f"{out_dir}/raw_transactions_rejects"

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_landing(batch).persist()
        try:
            write_batch(raw_from_parsed(parsed), raw_path, batch_id)
            write_batch(rejects_from_parsed(parsed), rejects_path, batch_id)
        finally:
            parsed.unpersist()

    run_available(landing_stream.writeStream.foreachBatch(handle), f"{out_dir}/_checkpoints/flatten")
    return spark.read.parquet(raw_path).select(*RAW_COLUMNS)


# ------------------------------------------ incremental refresh per batch


def latest_manifest(spark: SparkSession, path: str, before_batch: int) -> list:
    """Rows of the newest manifest stored by a micro-batch before ``before_batch``."""
    stored = stored_before(spark, path, before_batch, Warehouse.MANIFEST_SCHEMA + ", manifest_batch bigint")
    newest = stored.agg(F.max("manifest_batch")).first()[0]
    if newest is None:
        return []
    return stored.where(F.col("manifest_batch") == newest).drop("manifest_batch").collect()


class _LiveMarts:
    """Tables that follow a stream: each micro-batch goes on from the state that the one before it stored.

    After a micro-batch the table locations are stored as a small manifest, so a
    restart or a replayed micro-batch continues from the last completed state.
    """

    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark, self.states = spark, f"{out_dir}/_manifest"
        self.warehouse = Warehouse(spark, f"{out_dir}/warehouse", database_prefix="live_")
        self.pipeline = RefreshPipeline(spark, self.warehouse)

    def refresh(self, landed: DataFrame, batch_id: int, load_time: str | None, base: DataFrame | None = None) -> None:
        """Bring the tables up to newly landed rows; the first time, build them from what ``base`` holds already."""
        clock = load_time or landed.select(F.max("received_at").cast("string")).first()[0]
        self.warehouse.restore(latest_manifest(self.spark, self.states, batch_id))
        runs = []
        if not self.warehouse.has("raw_transactions"):
            first = landed if base is None or base.isEmpty() else base
            self.pipeline.full_refresh(first, None, clock, batch_id, count=False)
            runs.append((batch_id, clock, True))
            landed = None if first is landed else landed
        if landed is not None:
            self.pipeline.incremental_refresh(landed, landed, clock, batch_id)
            runs.append((batch_id, clock, False))
        self.warehouse.append("live_refreshes", self.spark.createDataFrame(runs, "batch_id bigint, load_time string, full_refresh boolean"))
        manifest = self.spark.createDataFrame(self.warehouse.manifest(), Warehouse.MANIFEST_SCHEMA)
        write_batch(manifest.withColumn("manifest_batch", F.lit(batch_id).cast("bigint")), self.states, batch_id)

    def latest(self) -> RefreshPipeline:
        self.warehouse.restore(latest_manifest(self.spark, self.states, 1 << 62))
        return self.pipeline


def stream_to_marts(spark: SparkSession, landing_stream: DataFrame, out_dir: str, load_time: str | None = None) -> DataFrame:
    """Follow a landing table: refresh on every micro-batch of landed rows and keep the summary current.

    The first micro-batch builds every table; later ones apply the
    incremental refresh with that micro-batch as the newly landed rows.
    """
    live = _LiveMarts(spark, out_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            live.refresh(batch, batch_id, load_time)

    run_available(landing_stream.writeStream.foreachBatch(handle), f"{out_dir}/_checkpoints/marts")
    return live.latest().summary()


def stream_topic_to_marts(
    spark: SparkSession,
    topic_stream: DataFrame,
    positions: DataFrame,
    landing: DataFrame,
    out_dir: str,
    clock: Callable[[], str] | None = None,
) -> RefreshPipeline:
    """Follow the topic: land each micro-batch's unread records, then refresh every layer incrementally.

    The tables are first built from what ``landing`` holds; if that is nothing,
    from the first records that land. The table ``live_refreshes`` logs every
    refresh. ``clock`` gives the arrival time of a micro-batch (default: now).
    """
    live, landed_path = _LiveMarts(spark, out_dir), f"{out_dir}/landing"
    land = land_topic_batch(positions, landed_path, f"{out_dir}/landing_rejects", clock=clock)

    def handle(batch: DataFrame, batch_id: int) -> None:
        land(batch, batch_id)
        rows = stored_before(spark, landed_path, batch_id + 1, "id bigint, topic string, message string, received_at timestamp_ntz", batch_id)
        if not rows.isEmpty():
            live.refresh(rows, batch_id, None, landing)

    run_available(topic_stream.writeStream.foreachBatch(handle), f"{out_dir}/_checkpoints/topic")
    return live.latest()


__all__ = [
    "fraud_alerts",
    "streaming_fraud_alerts",
    "streaming_dedup_transactions",
    "streaming_hourly_topic_counts",
    "streaming_windowed_fraud_with_watermark",
    "stream_flatten_landing",
    "stream_to_marts",
    "stream_topic_to_marts",
]


# Reference SQL (DuckDB, tables as views under their names) of the final
# results of the topic monitors over a whole topic export.
_TOPIC_OBJECTS_CTE = """
WITH r AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_feed),
d AS (SELECT *, TRY(decode(value)) AS message FROM r),
c AS (
  SELECT *, CASE WHEN message IS NOT NULL AND json_valid(message) THEN json_type(message) = 'OBJECT' ELSE false END
              AS is_object
  FROM d
),
o AS (SELECT * FROM c WHERE is_object)
"""

STREAMING_FRAUD_ALERTS_SQL = _TOPIC_OBJECTS_CTE + """
, f AS (
  SELECT topic, "partition", "offset", "timestamp",
         json_extract_string(message, '$.transaction_id') AS transaction_id,
         json_extract_string(message, '$.customer_id') AS customer_id,
         TRY_CAST(json_extract_string(message, '$.fraud_score') AS DECIMAL(18,2)) AS fraud_score,
         COALESCE(lower(json_extract_string(message, '$.is_fraud')) = 'true', false) AS is_fraud,
         COALESCE(lower(json_extract_string(message, '$.external_blacklist_flag')) = 'true', false) AS blacklisted
  FROM o
)
SELECT topic, "partition", "offset", transaction_id, customer_id, fraud_score, is_fraud, blacklisted, "timestamp"
FROM f WHERE is_fraud OR blacklisted
"""

STREAMING_DEDUP_TRANSACTIONS_SQL = _TOPIC_OBJECTS_CTE + """
, k AS (
  SELECT lower(trim(json_extract_string(message, '$.transaction_id'))) AS transaction_key,
         topic, "partition", "offset", "timestamp", message
  FROM o
)
SELECT transaction_key, topic, "partition", "offset", "timestamp", message FROM (
  SELECT *, row_number() OVER (PARTITION BY transaction_key ORDER BY "timestamp", "partition", "offset") AS rn
  FROM k WHERE transaction_key IS NOT NULL AND transaction_key <> ''
) WHERE rn = 1
"""

STREAMING_HOURLY_TOPIC_COUNTS_SQL = _TOPIC_OBJECTS_CTE + """
SELECT date_trunc('hour', "timestamp") AS hour, COUNT(*) AS records,
       COUNT(*) FILTER (WHERE is_object) AS valid_objects,
       COUNT(*) FILTER (WHERE is_object AND lower(json_extract_string(message, '$.is_fraud')) = 'true')
         AS fraud_labels
FROM c
GROUP BY 1
"""
