import tempfile
from datetime import datetime

from ledgerline.plans.topic import decode_messages, quarantine_bad_records, take_next_batch, unread_backlog_by_partition

T0 = datetime(2026, 3, 24, 0, 0, 0)


def _positions(spark):
    return spark.createDataFrame(
        [("landing_main", "tx", 0, 12, T0), ("other", "tx", 1, 5, T0)],
        "group_id string, topic string, partition int, committed_offset bigint, committed_at timestamp_ntz",
    )


def test_reconciliation_matches_python(spark, data_root):
    import json
    import os

    from ledgerline import jobs

    folder = os.path.join(data_root, "sf0.01")
    records = {}
    for r in jobs._topic(spark, folder).collect():
        records[(r.topic, r.partition, r.offset)] = r.value
    positions = {
        (r.topic, r.partition): r.committed_offset
        for r in jobs._positions(spark, folder).where("group_id = 'landing_main'").collect()
    }
    landed_docs = []
    for r in jobs.landing(spark, folder).collect():
        try:
            doc = json.loads(r.message)
        except (TypeError, ValueError):
            continue
        if isinstance(doc, dict):
            landed_docs.append(json.dumps(doc, sort_keys=True))
    landed_docs = set(landed_docs)
    expected = {}
    for (topic_name, partition, offset), value in records.items():
        row = expected.setdefault((topic_name, partition), [0, 0, 0])
        committed = positions.get((topic_name, partition))
        if committed is None or offset >= committed:
            continue
        row[0] += 1
        try:
            doc = json.loads(bytes(value).decode("utf-8")) if value is not None else None
        except (UnicodeDecodeError, ValueError):
            doc = None
        if isinstance(doc, dict):
            row[1] += 1
            row[2] += json.dumps(doc, sort_keys=True) in landed_docs
    got = {
        (r.topic, r.partition): [r.passed_records, r.valid_objects, r.landed]
        for r in jobs.landing_topic_reconciliation_job(spark, folder).collect()
    }
    assert got == expected
