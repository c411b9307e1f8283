"""Outgoing JSON records, event-time windows of the topic and one orchestrated run."""

import json
import os
from datetime import datetime

from ledgerline import jobs
from ledgerline.plans.orchestrate import ingest_and_refresh
from ledgerline.plans.publish import transactions_as_json
from ledgerline.plans.topic import unread_records
from ledgerline.schema import STG_TRANSACTIONS_COLUMNS


def test_published_records_hold_the_staged_rows(spark, sf001):
    staged = jobs.stg_transactions_full_job(spark, sf001)

    def plain(value):
        return value.strftime("%Y-%m-%dT%H:%M:%S.%f") if isinstance(value, datetime) else value

    want = sorted(repr([plain(v) if not hasattr(v, "as_tuple") else float(v) for v in row]) for row in staged.collect())
    got = []
    for record in transactions_as_json(staged).collect():
        assert record.key is None
        value = json.loads(record.value)
        assert list(value) == STG_TRANSACTIONS_COLUMNS
        decimals = {f.name for f in staged.schema if f.dataType.typeName() == "decimal"}
        got.append(repr([float(v) if k in decimals and v is not None else v for k, v in value.items()]))
    assert sorted(got) == want


def test_fraud_windows_follow_the_event_time(spark, tmp_path):
    # Made-up records: two events of one window, one of them produced late and exported twice, a
    # value that is no JSON, and a much later record that closes the windows before it.
    fraud = lambda at: json.dumps({"timestamp": at, "is_fraud": True})
    rows = [
        (0, fraud("2026-03-25T10:03:00Z"), "2026-03-25 10:03:10"),
        (1, fraud("2026-03-25T10:04:00Z"), "2026-03-25 10:21:00"),
        (1, fraud("2026-03-25T10:04:00Z"), "2026-03-25 10:21:00"),
        (2, "{bad", "2026-03-25 10:25:00"),
        (3, fraud("2099-01-01T00:00:00Z"), "2026-03-25 12:00:00"),
    ]
    feed = spark.createDataFrame(rows, "offset bigint, value string, at string").selectExpr(
        "'t' AS topic", "0 AS partition", "offset", "cast(value AS binary) AS value", "cast(at AS timestamp) AS timestamp"
    )
    feed.write.parquet(os.path.join(tmp_path, "topic_feed.parquet"))
    found = jobs.streaming_windowed_fraud_with_watermark_job(spark, str(tmp_path)).collect()
    got = sorted((r.window_start.minute, r.records, r.valid_objects, r.fraud_labels) for r in found)
    assert got == [(0, 2, 2, 2), (20, 1, 0, 0)]


def test_orchestrated_runs_take_consecutive_batches(spark, sf001, tmp_path):
    landing, topic, positions = (
        spark.read.parquet(os.path.join(sf001, f"{name}.parquet")) for name in ("landing_messages", "topic_feed", "consumer_positions")
    )
    unread = unread_records(topic, positions).count()
    first, n = unread // 2 + 1, 10 * unread

    def run(size, day):
        summary = ingest_and_refresh(spark, landing, topic, positions, str(tmp_path), size, f"2026-04-0{day} 00:00:00")
        ids = landed_keys()
        return sorted(summary.drop("avg_fraud_score").collect(), key=str), ids

    def landed_keys():
        return [r.id for r in spark.table("run_landing.landed_records").select("id").collect()]

    one, ids_one = run(first, 1)
    again, ids_again = run(first, 1)
    assert again == one and sorted(ids_again) == sorted(ids_one)
    two, ids_two = run(n, 2)
    assert len(ids_two) == len(set(ids_two)) and set(ids_one) < set(ids_two)
    three, ids_three = run(n, 3)
    assert sorted(ids_three) == sorted(ids_two)
    total = lambda rows: sum(r.total_transactions for r in rows)
    assert total(one) <= total(two) == total(three)
