"""A refresh does the work of its new rows, whatever the tables already hold."""

import tempfile

from ledgerline import jobs
from ledgerline.plans import refresh
from ledgerline.plans.refresh import RefreshPipeline, applied_runs, replay
from ledgerline.sources.tables import read_table, visible_at
from ledgerline.sources.warehouse import Warehouse


def _warehouse(spark):
    return Warehouse(spark, tempfile.mkdtemp(prefix="replay-work-"), register=False)


def test_replay_parses_the_landing_table_once(spark, sf001, monkeypatch):
    parsed = []
    parse = refresh.parse_landing
    monkeypatch.setattr(refresh, "parse_landing", lambda rows: parsed.append(1) or parse(rows))
    runs = applied_runs(read_table(spark, sf001, "refresh_runs"))[:3]
    _, reports = replay(spark, jobs.landing(spark, sf001), runs, _warehouse(spark))
    assert len(reports) == 3 and len(parsed) == 1


def test_marts_compare_new_loads_only_and_all_after_a_failure(spark, sf001, monkeypatch):
    landing = jobs.landing(spark, sf001)
    days = ["2026-03-10 00:00:00", "2026-03-15 00:00:00", "2026-03-20 00:00:00", "2026-03-25 00:00:00"]
    since = lambda a, b: landing.where(f"received_at > timestamp_ntz'{a}' and received_at <= timestamp_ntz'{b}'")
    compared = []
    new_rows = refresh.marts.fct_new_rows
    monkeypatch.setattr(refresh.marts, "fct_new_rows", lambda known, staged, *dims: compared.append(staged.count()) or new_rows(known, staged, *dims))
    pipeline = RefreshPipeline(spark, _warehouse(spark))
    pipeline.full_refresh(landing, days[0], days[0], count=False)
    pipeline.incremental_refresh(visible_at(landing, days[1]), since(*days[:2]), days[1])
    assert 0 < compared[-1] < pipeline.table("stg_transactions").count()

    # A run that stops before its marts leaves them to the next one.
    pipeline.refresh_raw(visible_at(landing, days[2]), since(*days[1:3]))
    pipeline.refresh_staging()
    pipeline.incremental_refresh(visible_at(landing, days[3]), since(*days[2:]), days[3])
    ids = lambda name: {r[0] for r in pipeline.table(name).select("transaction_id").distinct().collect()}
    assert ids("stg_transactions") - {None} == ids("fct_transactions") - {None}


def test_drift_counts_both_sides(spark, sf001):
    folder = tempfile.mkdtemp(prefix="drift-")
    read_table(spark, sf001, "landing_messages").write.parquet(f"{folder}/landing_messages.parquet")
    read_table(spark, sf001, "refresh_runs").where("run_id <= 2").write.parquet(f"{folder}/refresh_runs.parquet")
    rows = {r.table_name: r for r in jobs.refresh_drift_by_table_job(spark, folder).collect()}
    pipeline, reports = jobs.replay_logged_runs(spark, folder)
    assert list(rows) == refresh.TABLE_NAMES
    for name, r in rows.items():
        assert r.replay_rows == reports[-1].row_counts[name] == pipeline.table(name).count(), name
        assert r.replay_rows - r.full_rows == r.only_in_replay - r.only_in_full, name
    assert rows["raw_transactions"].replay_rows > 0 and rows["raw_transactions"].only_in_replay == 0


def test_drift_of_rows_that_repeat(spark):
    left = spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "k int, v string")
    right = spark.createDataFrame([(1, "a"), (2, None), (2, None), (3, "b")], "k int, v string")
    drift = refresh.multiset_drift(left, right).first()
    assert (drift.left_rows, drift.right_rows, drift.only_left, drift.only_right) == (3, 4, 1, 2)


def test_refresh_writes_rows_and_rejects_from_one_parse(spark, monkeypatch):
    # Made-up messages: one good, one with an amount that is no number.
    messages = ['{"transaction_id": "t1", "transaction_amount": 5}', '{"transaction_id": "t2", "transaction_amount": "many"}']
    rows = spark.createDataFrame([(i, "t", m, "2026-03-02 10:00:00") for i, m in enumerate(messages * 2)], "id long, topic string, message string, at string")
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    def held(*_):
        raise AssertionError("parsed rows are held between two writes")

    parse = refresh.parse_landing
    monkeypatch.setattr(type(rows), "persist", held)
    monkeypatch.setattr(refresh, "parse_landing", lambda landing: (lambda p: p.mapInArrow(counted, p.schema))(parse(landing)))
    landing = rows.selectExpr("id", "topic", "message", "cast(at as timestamp_ntz) as received_at")
    pipeline = RefreshPipeline(spark, _warehouse(spark))
    pipeline.full_refresh(landing.where("id < 2"), None, "2026-03-02 12:00:00", count=False)
    pipeline.refresh_raw(landing, landing.where("id >= 2"))
    assert sorted(r.id for r in pipeline.table("raw_transactions").collect()) == [0, 2]
    rejects = pipeline.table("raw_transactions_rejects").collect()
    assert sorted((r.id, r.field, r.value_text) for r in rejects) == [(i, "transaction_amount", "many") for i in (1, 3)]
    assert read.value == 4
