"""Plan checks: built-in expressions only, no cartesian products, pruned scans."""

import contextlib
import io
import os
import tempfile

import pytest

from ledgerline import jobs
from ledgerline.plans.raw import raw_transactions
from ledgerline.plans.refresh import RefreshPipeline
from ledgerline.sources.warehouse import Warehouse

LAZY_JOBS = [
    "raw_transactions", "latest_transactions", "daily_fraud_kpis", "risk_flag_pairs", "recomputed_customer_activity",
    "velocity_bursts", "customer_footprint", "payload_field_profile", "duplicate_transaction_ids",
    "out_of_order_arrivals", "customer_scd2_history", "decode_messages", "unread_backlog_by_partition",
    "landing_topic_reconciliation", "take_next_batch",
]


def _plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_no_python_or_cartesian(spark, sf001, name):
    plan = _plan(getattr(jobs, f"{name}_job")(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_flatten_stays_in_generated_code(spark, sf001):
    plan = _plan(raw_transactions(jobs.landing(spark, sf001)))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "Exchange", "Join"):
        assert bad not in plan, bad


def test_mark_prunes_arrival_folders(spark, sf001):
    pipeline = RefreshPipeline(spark, Warehouse(spark, tempfile.mkdtemp(prefix="plans-"), register=False))
    pipeline.full_refresh(jobs.landing(spark, sf001), None, "2026-03-29 12:00:00")
    plan = _plan(pipeline._raw_since("2026-03-19 00:00:00"))
    pruned = next(line for line in plan.splitlines() if "PartitionFilters:" in line)
    assert "isnotnull(received_date" in pruned and ">= 2026-03-19" in pruned
    assert "GreaterThan(received_at" in plan


def test_summary_reads_only_needed_columns(spark, sf001):
    pipeline = RefreshPipeline(spark, Warehouse(spark, tempfile.mkdtemp(prefix="plans-"), register=False))
    pipeline.full_refresh(jobs.landing(spark, sf001), None, "2026-03-29 12:00:00")
    plan = _plan(pipeline.summary())
    assert "ReadSchema: struct<customer_id:bigint>" in plan
    assert "partial_count" in plan
    assert os.path.basename(pipeline.warehouse.locations["fct_transactions"]).startswith("v")
