"""Histories and trailing-window reports checked against plain-Python versions on real data."""

import os
from collections import defaultdict
from datetime import timedelta

import pytest

from ledgerline.plans.analytics import recomputed_customer_activity, velocity_bursts
from ledgerline.plans.history import customer_scd2_history, device_scd2_history
from ledgerline.plans.latest import latest_transactions
from ledgerline.plans.raw import raw_transactions
from ledgerline.sources.tables import read_landing


@pytest.fixture(scope="module")
def raw(spark, data_root):
    landing = read_landing(spark, os.path.join(data_root, "sf0.01", "landing_messages.parquet"))
    return raw_transactions(landing).cache()


def _expected_versions(rows, attrs):
    by_key = defaultdict(list)
    for r in rows:
        by_key[r[0]].append(r)
    out = {}
    for key, items in by_key.items():
        items.sort(key=lambda r: (r[1], r[2]))
        starts = [r for i, r in enumerate(items) if i == 0 or r[3:] != items[i - 1][3:]]
        for v, r in enumerate(starts, 1):
            valid_to = starts[v][1] if v < len(starts) else None
            out[(key, v)] = (*r[3:], r[1], valid_to, v == len(starts))
    return out


def _check_history(df, rows, key, attrs):
    got = {(r[key], r.version): (*[r[a] for a in attrs], r.valid_from, r.valid_to, r.is_current) for r in df.collect()}
    assert got == _expected_versions(rows, attrs)


def test_customer_history(raw):
    attrs = ["customer_email", "customer_phone", "customer_location", "customer_previous_fraud"]
    rows = []
    for r in raw.where("customer_id is not null and received_at is not null").collect():
        text = r.customer_id.strip()
        if text.lstrip("+-").isdigit():
            rows.append((int(text), r.received_at, r.id, *[r[a] for a in attrs]))
    _check_history(customer_scd2_history(raw), rows, "customer_id", attrs)


def test_device_history(raw):
    attrs = ["device_type", "device_os", "browser"]
    rows = [
        (r.device_id, r.received_at, r.id, *[r[a] for a in attrs])
        for r in raw.where("device_id is not null and received_at is not null").collect()
    ]
    _check_history(device_scd2_history(raw), rows, "device_id", attrs)


def test_trailing_activity_and_velocity(raw):
    latest = latest_transactions(raw).cache()
    rows = latest.where("customer_id is not null and transaction_timestamp is not null").collect()
    by_customer = defaultdict(list)
    for r in rows:
        by_customer[r.customer_id].append(r)
    got = {r.transaction_key: r for r in recomputed_customer_activity(latest).collect()}
    assert len(got) == len(rows)
    for r in rows:
        others = by_customer[r.customer_id]
        t = r.transaction_timestamp
        week = [o for o in others if t - timedelta(days=7) <= o.transaction_timestamp < t]
        day = [o for o in others if t - timedelta(hours=24) <= o.transaction_timestamp < t]
        amounts = [o.transaction_amount for o in week if o.transaction_amount is not None]
        g = got[r.transaction_key]
        assert (g.computed_count_7d, g.computed_count_24h) == (len(week), len(day))
        if amounts:
            assert g.computed_avg_7d == pytest.approx(float(sum(amounts)) / len(amounts), rel=1e-12)
        else:
            assert g.computed_avg_7d is None
    bursts = {r.transaction_key: r.count_1h for r in velocity_bursts(latest, threshold=2).collect()}
    for r in rows:
        t = r.transaction_timestamp
        n = sum(1 for o in by_customer[r.customer_id] if t - timedelta(hours=1) < o.transaction_timestamp <= t)
        assert bursts.get(r.transaction_key, 0 if n < 2 else -1) == (n if n >= 2 else 0)
