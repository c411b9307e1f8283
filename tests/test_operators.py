import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from ledgerline.operators.incremental import latest_per_key, unseen_keys, upsert
from ledgerline.operators.windows import trailing_aggregates


def test_unseen_keys_plain_and_null_aware(spark):
    source = spark.createDataFrame([(1,), (2,), (None,)], "k int")
    target = spark.createDataFrame([(1,), (None,)], "k int")
    assert sorted(r.k for r in unseen_keys(source, target, "k").collect()) == [2]
    assert unseen_keys(source, target, "k", null_aware=True).count() == 0
    empty = spark.createDataFrame([], "k int")
    assert sorted(r.k for r in unseen_keys(source, empty, "k", null_aware=True).collect() if r.k) == [1, 2]
    assert unseen_keys(source, empty, "k", null_aware=True).count() == 3


def test_upsert_keeps_null_keys_and_batch_repeats(spark):
    target = spark.createDataFrame([("a", 1), ("b", 1), (None, 1)], "k string, v int")
    delta = spark.createDataFrame([("a", 2), ("c", 2), ("c", 3), (None, 2)], "k string, v int")
    got = sorted((r.k or "", r.v) for r in upsert(target, delta, "k").collect())
    assert got == [("", 1), ("", 2), ("a", 2), ("b", 1), ("c", 2), ("c", 3)]


def test_latest_per_key_null_time_is_latest_and_id_breaks_ties(spark):
    t = datetime(2026, 3, 1, 10)
    rows = [(1, "x", t, "old"), (2, "x", t, "tie-high-id"), (3, "y", t, "timed"), (4, "y", None, "untimed"),
            (5, None, t, "null-key")]
    df = spark.createDataFrame(rows, "id bigint, k string, received_at timestamp_ntz, v string")
    got = {r.k: r.v for r in latest_per_key(df, "k", ["k", "v", "received_at"]).collect()}
    assert got == {"x": "tie-high-id", "y": "untimed", None: "null-key"}


def test_trailing_aggregates_match_brute_force(spark):
    rng = random.Random(3)
    start = datetime(2026, 3, 1)
    rows = []
    for i in range(400):
        key = "hot" if rng.random() < 0.4 else f"c{rng.randrange(20)}"
        ts = start + timedelta(minutes=rng.randrange(0, 60 * 24 * 20))
        if rng.random() < 0.1 and rows:
            ts = rows[-1][2]  # ties on purpose
        rows.append((f"t{i}", key, ts, float(rng.randrange(1, 100))))
    df = spark.createDataFrame(rows, "id string, k string, ts timestamp_ntz, amount double")
    day = 24 * 3600 * 1_000_000
    got = trailing_aggregates(
        df, "k", "ts", lookback_micros=7 * day, bucket_micros=7 * day,
        frames={"n7": (-7 * day, -1, F.count), "n1h": (-(3600 * 1_000_000 - 1), 0, F.count)},
    ).collect()
    by_id = {r.id: r for r in got}
    assert len(by_id) == len(rows)
    for rid, k, ts, _ in rows:
        n7 = sum(1 for _, k2, t2, _ in rows if k2 == k and ts - timedelta(days=7) <= t2 < ts)
        n1h = sum(1 for _, k2, t2, _ in rows if k2 == k and ts - timedelta(hours=1) < t2 <= ts)
        assert by_id[rid].n7 == n7, rid
        assert by_id[rid].n1h == n1h, rid


def test_gate_fails_on_empty_landing_and_writes_nothing(spark):
    import tempfile

    import pytest

    from ledgerline.operators.incremental import require_rows
    from ledgerline.plans.refresh import RefreshPipeline
    from ledgerline.sources.warehouse import Warehouse

    empty = spark.createDataFrame([], "id bigint, topic string, message string, received_at timestamp_ntz")
    with pytest.raises(RuntimeError):
        require_rows(empty)
    warehouse = Warehouse(spark, tempfile.mkdtemp(prefix="gate-"), register=False)
    with pytest.raises(RuntimeError):
        RefreshPipeline(spark, warehouse).full_refresh(empty, None, "2026-03-29 12:00:00")
    assert warehouse.locations == {}
