"""Two refresh runs and a full refresh over seven hand-made messages.

The messages are made up for the test; expected values follow the loading
rules: high-water marks, type-1 customers, insert-only devices, merchants and
facts, and the merchant fan-out of the fact table.
"""

import json
import tempfile

import pytest

from ledgerline.plans.refresh import RefreshPipeline
from ledgerline.sources.warehouse import Warehouse

MESSAGES = [
    # run, id, time, txn, customer, email, merchant, category, device, os, score, fraud
    (1, 1, "10:00:01", "t1", 1001, "a@example.com", 101, "Food", "d1", "iOS", 10, False),
    (1, 2, "10:00:02", "t2", 1001, "b@example.com", 102, "Food", "d1", "Android", 40, True),
    (1, 3, "10:00:03", "t3", 1002, None, 102, "Gaming", "d2", "iOS", 70, False),
    (2, 4, "11:00:01", "t4", 1001, "c@example.com", 101, "Fashion", "d1", "Windows", 50, False),
    (2, 5, "11:00:02", "t3", 1002, "d@example.com", 102, "Gaming", "d2", "iOS", 90, True),
    (2, 6, "11:00:03", "t5", 1003, "e@example.com", 103, "Food", "d3", "iOS", 20, False),
    (2, 7, "10:00:03", "t6", 1004, "f@example.com", 104, "Food", "d4", "iOS", 99, True),
]


def _landing(spark, run):
    rows = []
    for r, i, time, txn, cust, email, merch, cat, dev, os_, score, fraud in MESSAGES:
        if r > run:
            continue
        ts = f"2024-01-01T{time}"
        doc = {
            "transaction_id": txn, "customer_id": cust, "merchant_id": merch, "transaction_amount": 10.0,
            "currency": "USD", "timestamp": ts, "customer_email": email, "customer_phone": "555",
            "customer_location": "here", "customer_risk_score": 1.0, "customer_previous_fraud": False,
            "device_id": dev, "device_type": "Mobile", "device_os": os_, "browser": "b",
            "merchant_category": cat, "fraud_score": score, "is_fraud": fraud,
        }
        rows.append((i, "transactions_raw", json.dumps(doc), ts.replace("T", " ")))
    df = spark.createDataFrame(rows, "id bigint, topic string, message string, received_at string")
    return df.selectExpr("id", "topic", "message", "cast(received_at as timestamp_ntz) as received_at")


@pytest.fixture(scope="module", params=[1, 4], ids=["whole-rewrite", "key-buckets"])
def runs(spark, request):
    wh = Warehouse(
        spark, tempfile.mkdtemp(prefix="scenario-"), database_prefix="scenario_", register=False,
        upsert_buckets=request.param,
    )
    pipeline = RefreshPipeline(spark, wh)
    first = pipeline.full_refresh(_landing(spark, 1), None, "2024-02-01 00:00:00", 1)
    summary1 = {r.customer_id: r for r in pipeline.summary().collect()}
    new_rows = _landing(spark, 2).where("id > 3")
    second = pipeline.incremental_refresh(_landing(spark, 2), new_rows, "2024-02-02 00:00:00", 2)
    summary2 = {r.customer_id: r for r in pipeline.summary().collect()}
    dim2 = {r.customer_id: r for r in pipeline.table("dim_customer").collect()}
    devices2 = {r.device_id: r.device_os for r in pipeline.table("dim_device").collect()}
    fct2 = [(r.transaction_id, r.fraud_score) for r in pipeline.table("fct_transactions").collect()]
    wh_full = Warehouse(spark, tempfile.mkdtemp(prefix="scenario-full-"), register=False)
    full_pipeline = RefreshPipeline(spark, wh_full)
    full = full_pipeline.full_refresh(_landing(spark, 2), None, "2024-02-02 00:00:00", 3)
    summary3 = {r.customer_id: r for r in full_pipeline.summary().collect()}
    return first, second, full, summary1, summary2, summary3, dim2, devices2, fct2


EXPECTED_COUNTS = {
    "raw_transactions": (3, 7, 7),
    "stg_transactions": (3, 5, 7),
    "stg_behavior": (3, 5, 7),
    "stg_customers": (2, 3, 4),
    "stg_devices": (2, 3, 4),
    "stg_merchants": (3, 5, 6),
    "dim_customer": (2, 3, 4),
    "dim_device": (2, 3, 4),
    "dim_merchant": (3, 4, 6),
    "fct_transactions": (5, 7, 12),
}


def test_row_counts(runs):
    first, second, full = runs[:3]
    for table, expected in EXPECTED_COUNTS.items():
        got = (first.row_counts[table], second.row_counts[table], full.row_counts[table])
        assert got == expected, table


def test_summaries(runs):
    s1, s2, s3 = runs[3:6]
    assert {k: (v.total_transactions, v.total_fraud, v.avg_fraud_score) for k, v in s1.items()} == {
        1001: (3, 2, 30.0), 1002: (2, 0, 70.0)}
    assert {k: (v.total_transactions, v.total_fraud, v.avg_fraud_score) for k, v in s2.items()} == {
        1001: (4, 2, 35.0), 1002: (2, 0, 70.0), 1003: (1, 0, 20.0)}
    got3 = {k: (v.total_transactions, v.total_fraud, round(v.avg_fraud_score, 9)) for k, v in s3.items()}
    assert got3 == {1001: (6, 2, round(200 / 6, 9)), 1002: (4, 2, 80.0), 1003: (1, 0, 20.0), 1004: (1, 1, 99.0)}
    assert str(s2[1001].last_transaction_date) == "2024-01-01 11:00:01"


def test_type1_and_insert_only_rules(runs):
    second = runs[1]
    dim2, devices2, fct2 = runs[6:9]
    assert second.marks["stg_transactions"][0].startswith("2024-01-01 10:00:03")
    assert dim2[1001].customer_email == "c@example.com"
    assert dim2[1002].customer_email is None
    assert str(dim2[1002].load_date).startswith("2024-02-01")
    assert devices2["d1"] == "Android"
    assert sorted(s for t, s in fct2 if t == "t3") == [70, 70]
