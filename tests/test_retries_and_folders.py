"""Streams over folders of part files, and refreshes that fail half-way and run again."""

import pytest
from pyspark.sql import functions as F

from ledgerline import jobs
from ledgerline.functions.casts import as_timestamp
from ledgerline.operators import components as graph
from ledgerline.plans.identity import connected_customers
from ledgerline.plans.refresh import RefreshPipeline
from ledgerline.schema import TABLE_NAMES
from ledgerline.session import work_dir
from ledgerline.sources.warehouse import Warehouse


def rows_of(df):
    return sorted(str(tuple(r)) for r in df.drop("load_date", "received_at").collect())


@pytest.mark.parametrize("job", [jobs.stream_topic_to_landing_job, jobs.streaming_fraud_alerts_job])
def test_streams_read_folders_of_part_files(spark, sf001, tmp_path, job):
    for name in ("topic_feed", "consumer_positions", "landing_messages"):
        spark.read.parquet(f"{sf001}/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    one_file = rows_of(job(spark, sf001))
    assert one_file and rows_of(job(spark, str(tmp_path))) == one_file


class Interrupted(Warehouse):
    """A warehouse whose write number ``fails_at`` stores its rows and then fails."""

    writes, fails_at = 0, None

    def _write_load(self, *args):
        load = super()._write_load(*args)
        self.writes += 1
        if self.writes == self.fails_at:
            raise OSError("made-up failure after a write")
        return load


def test_a_retried_refresh_equals_a_clean_one(spark, sf001):
    landing = jobs.landing(spark, sf001)
    cut = F.lit("2026-03-20").cast("timestamp_ntz")
    early, late = landing.where(F.col("received_at") <= cut), landing.where(F.col("received_at") > cut)

    def refreshed(fails_at):
        warehouse = Interrupted(spark, work_dir(spark, "retry"), register=False)
        pipeline = RefreshPipeline(spark, warehouse)
        pipeline.full_refresh(early, None, "2026-03-20 00:00:00", count=False)
        saved = warehouse.manifest()
        warehouse.writes, warehouse.fails_at = 0, fails_at
        if fails_at:
            with pytest.raises(OSError):
                pipeline.incremental_refresh(landing, late, "2026-03-29 00:00:00")
            warehouse.restore(saved)
        pipeline.incremental_refresh(landing, late, "2026-03-29 00:00:00")
        return {name: rows_of(pipeline.table(name)) for name in TABLE_NAMES}

    clean = refreshed(None)
    for fails_at in (1, 2, 11):
        assert refreshed(fails_at) == clean


def test_a_long_chain_is_one_cluster(spark):
    rows = [(i, f"d{i // 2}", f"i{(i + 1) // 2}") for i in range(200)]
    found = connected_customers(spark.createDataFrame(rows, "customer_id long, device_id string, ip_address string"))
    assert {tuple(r) for r in found.select("cluster_id").distinct().collect()} == {(0,)}


def test_a_year_or_month_is_no_timestamp(spark):
    rows = spark.createDataFrame([("2026",), ("2026-03",), ("2026-03-01",), ("2026-03-01T10:00:00Z",)], "t string")
    assert [r[0] is None for r in rows.select(as_timestamp(F.col("t"))).collect()] == [True, True, False, False]


def test_a_long_chain_of_customers_closes_in_few_rounds(spark, monkeypatch):
    rounds, stored = [], graph.stored
    monkeypatch.setattr(graph, "stored", lambda df, name: (rounds.append(name), stored(df, name))[1])
    chain = [1, *range(800, 1, -1)]
    rows = [(c, device, None) for i, c in enumerate(chain) for device in (f"d{i}", f"d{i + 1}")]
    found = connected_customers(spark.createDataFrame(rows, "customer_id long, device_id string, ip_address string"))
    assert {(r.customer_id, r.cluster_id) for r in found.collect()} == {(c, 1) for c in chain}
    assert len(rounds) < 30


def test_a_small_batch_rewrites_its_own_dates_only(spark, sf001, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), register=False)
    pipeline, landing = RefreshPipeline(spark, warehouse), jobs.landing(spark, sf001)
    pipeline.full_refresh(landing, "2026-03-25 00:00:00", "2026-03-25 00:00:00", count=False)
    before, manifest = rows_of(pipeline.table("stg_transactions")), warehouse.manifest()
    # One stored transaction lands again, beside a few new ones.
    new = landing.where("received_at > timestamp_ntz'2026-03-25 00:00:00'").orderBy("received_at").limit(8)
    old = landing.where("message like '{%transaction_id%' and received_at < timestamp_ntz'2026-03-12 00:00:00'").orderBy("received_at").limit(1)
    again = old.select((F.col("id") + 1_000_000_000_000).alias("id"), "topic", "message", F.lit("2026-03-26 12:00:00").cast("timestamp_ntz").alias("received_at"))
    pipeline.refresh_raw(landing, new.unionByName(again))
    pipeline.refresh_staging()
    dates = warehouse.read("stg_transactions").select("received_date").distinct().count()
    [rewritten] = warehouse.replaced["stg_transactions"].values()
    assert 1 <= len(rewritten) <= 2 < dates / 2
    written = spark.read.parquet(f"{warehouse.locations['stg_transactions']}/load_key={warehouse.loads['stg_transactions'][1]}")
    assert {str(r[0]) for r in written.select("received_date").distinct().collect()} <= {*rewritten, "2026-03-25", "2026-03-26"}
    # The state before the run is still there.
    warehouse.restore(manifest)
    assert rows_of(pipeline.table("stg_transactions")) == before
