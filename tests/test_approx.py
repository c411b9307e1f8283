"""Sketch-based reports checked against exact values within their stated tolerance."""

import math
from collections import defaultdict

from ledgerline import jobs
from ledgerline.plans.latest import latest_transactions
from ledgerline.plans.raw import raw_transactions


def _passes(values, q, got):
    values = sorted(values)
    exact = values[max(0, math.ceil(q * len(values)) - 1)]
    share = sum(1 for v in values if v <= got) / len(values)
    return abs(share - q) <= 0.01 or abs(got - exact) <= 0.05 * abs(exact)


def test_distinct_customers_within_five_percent(spark, sf01):
    latest = latest_transactions(raw_transactions(jobs.landing(spark, sf01)))
    exact = defaultdict(set)
    for r in latest.where("merchant_id is not null and customer_id is not null and transaction_timestamp is not null").collect():
        exact[(r.merchant_id, r.transaction_timestamp.date())].add(r.customer_id)
    got = {(r.merchant_id, r.event_date): r.customers for r in jobs.approx_distinct_customers_by_merchant_day_job(spark, sf01).collect()}
    assert set(got) == set(exact)
    for key, customers in exact.items():
        assert abs(got[key] - len(customers)) <= 0.05 * len(customers)


def test_amount_quantiles(spark, sf01):
    latest = latest_transactions(raw_transactions(jobs.landing(spark, sf01)))
    amounts = defaultdict(list)
    for r in latest.where("transaction_amount is not null").collect():
        amounts[r.merchant_category].append(float(r.transaction_amount))
    for r in jobs.approx_amount_quantiles_by_category_job(spark, sf01).collect():
        values = amounts[r.merchant_category]
        assert r.transactions == len(values)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _passes(values, q, got), (r.merchant_category, q)


def test_arrival_lag_quantiles(spark, sf01):
    raw = raw_transactions(jobs.landing(spark, sf01))
    lags = defaultdict(list)
    for r in raw.where("transaction_timestamp is not null and received_at is not null").collect():
        lags[r.received_at.date()].append((r.received_at - r.transaction_timestamp).total_seconds())
    for r in jobs.approx_arrival_lag_quantiles_job(spark, sf01).collect():
        values = lags[r.arrival_date]
        assert r.rows == len(values)
        for q, got in ((0.5, r.p50_lag), (0.99, r.p99_lag)):
            assert _passes(values, q, got), (r.arrival_date, q)
