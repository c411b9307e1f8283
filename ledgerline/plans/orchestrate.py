"""Orchestrated runs: ingest a batch from the topic, gate, then refresh raw,
staging and marts incrementally.

A run lands the valid ones of its unread records with the run's start as
arrival time, writes the others to a rejects table, stores the consumed
positions after landing, checks that the landing table is not empty and applies
the incremental refresh to the tables that the run before it left.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.casts import timestamp_literal
from ledgerline.plans.refresh import RefreshPipeline
from ledgerline.plans.topic import RECORD_KEY, advance_positions, reject_reason, take_next_batch, unread_until
from ledgerline.schema import LANDING_COLUMNS
from ledgerline.sources.warehouse import Warehouse
from ledgerline.streaming.ingest import landing_id, write_batch
from ledgerline.streaming.monitors import latest_manifest


@dataclass
class IngestRun:
    """One run: when it started, its tables, and how many records it took and landed."""

    started_at: str
    pipeline: RefreshPipeline
    consumed: int
    landed: int


def land_records(records: DataFrame, received_at: str) -> DataFrame:
    """Landing rows for records that have no reason to be rejected."""
    return records.where("reason is null").select(
        landing_id().alias("id"),
        "topic",
        F.col("value").cast("string").alias("message"),
        timestamp_literal(received_at).alias("received_at"),
    )


def run_once(
    spark: SparkSession,
    landing: DataFrame,
    positions: DataFrame,
    out_dir: str,
    take: Callable[[DataFrame], DataFrame],
    started_at: str,
    previous_load_time: str,
) -> IngestRun:
    """Land the records that ``take`` picks from the stored positions on, and refresh every layer.

    The first run in ``out_dir`` builds all tables from ``landing`` and reads
    on from ``positions``. A later run continues from the tables and positions
    that the last run with an earlier start left there, so repeating a run
    with the same start, after a failure for example, replaces it.
    """
    run = int(datetime.fromisoformat(started_at).replace(tzinfo=UTC).timestamp() * 1_000_000)
    states = f"{out_dir}/states"
    warehouse = Warehouse(spark, f"{out_dir}/warehouse", database_prefix="run_")
    pipeline = RefreshPipeline(spark, warehouse)
    warehouse.restore(latest_manifest(spark, states, run))
    if not warehouse.has("raw_transactions"):
        pipeline.full_refresh(landing, None, previous_load_time, count=False)
        warehouse.replace("consumer_positions", positions)

    stored = warehouse.read("consumer_positions")
    # The batch is read from the topic once, and told apart from earlier ones.
    batch = warehouse.replace("consumed_batch", take(stored).withColumn("reason", reject_reason(F.col("value"))))
    landed = warehouse.replace("landed_batch", land_records(batch, started_at))
    all_landed = warehouse.append("landed_records", landed)
    rejects = batch.where("reason is not null").select(*RECORD_KEY, "value", "timestamp", "reason")
    warehouse.append("landing_rejects", rejects)
    # Positions are stored only after the records have landed.
    warehouse.replace("consumer_positions", advance_positions(stored, batch).select(*stored.columns))

    pipeline.incremental_refresh(landing.select(*LANDING_COLUMNS).unionByName(all_landed), landed, started_at)
    # The run counts from here on; a later one starts from these tables.
    state = spark.createDataFrame(warehouse.manifest(), Warehouse.MANIFEST_SCHEMA)
    write_batch(state.withColumn("manifest_batch", F.lit(run).cast("bigint")), states, run)
    return IngestRun(started_at, pipeline, batch.count(), landed.count())


def ingest_and_refresh(
    spark: SparkSession,
    landing: DataFrame,
    topic: DataFrame,
    positions: DataFrame,
    out_dir: str,
    n: int = 100,
    started_at: str = "2026-04-01 00:00:00",
    previous_load_time: str = "2026-03-29 12:00:00",
) -> DataFrame:
    """One run over the next ``n`` unread records; returns the summary."""
    take = lambda stored: take_next_batch(topic, stored, n)
    return run_once(spark, landing, positions, out_dir, take, started_at, previous_load_time).pipeline.summary()


def catch_up(
    spark: SparkSession,
    landing: DataFrame,
    topic: DataFrame,
    positions: DataFrame,
    out_dir: str,
    missed: list[str],
    previous_load_time: str = "2026-03-29 12:00:00",
) -> DataFrame:
    """Make up for missed runs in order; returns a row for each: ``run_at, consumed, landed, staged_rows, fact_transactions``.

    Each run takes what was produced before its start, the last one all that is
    left. It goes on from the positions and tables of the run before, so no
    record is taken twice or left out. ``fact_transactions`` counts distinct ids.
    """
    done = []
    for at in missed:
        take = lambda stored, until=None if at == missed[-1] else at: unread_until(topic, stored, until)
        run = run_once(spark, landing, positions, out_dir, take, at, previous_load_time)
        facts = run.pipeline.table("fct_transactions").agg(F.count_distinct("transaction_id")).first()[0]
        done.append((at, run.consumed, run.landed, run.pipeline.table("stg_transactions").count(), facts))
    report = spark.createDataFrame(done, "run_at string, consumed bigint, landed bigint, staged_rows bigint, fact_transactions bigint")
    return report.withColumn("run_at", F.col("run_at").cast("timestamp_ntz"))
