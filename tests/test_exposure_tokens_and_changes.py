"""Fraud exposure, pseudonymised transactions and published summary changes against plain versions."""

import hashlib
import hmac
import json
from decimal import Decimal as D

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline import jobs
from ledgerline.plans.identity import fraud_exposure
from ledgerline.plans.latest import latest_transactions
from ledgerline.plans.marts import fraud_summary_changes
from ledgerline.plans.privacy import PRIVACY_INPUTS, pseudonymised_transactions
from ledgerline.plans.publish import changes_as_json


def test_exposure_solves_its_equations(spark):
    rng = np.random.default_rng(3)
    rows = [(int(c), f"d{rng.integers(0, 25)}", f"i{rng.integers(0, 40)}" if c % 3 else None, bool(rng.random() < 0.1)) for c in rng.integers(0, 40, 90)]
    rows += [(100 + i, f"chain{i}", f"chain{i + 1}", i == 0) for i in range(12)]  # no kind shares a name: nobody is tied
    rows += [(200 + i, f"way{i // 2}", f"way{(i + 1) // 2}", i == 0) for i in range(12)]  # a chain of customers
    rows += [(300, None, None, True), (301, "alone", None, None), (None, "d1", "i1", True)]
    customers = sorted({r[0] for r in rows if r[0] is not None})
    has = {c: {(k, r[k]) for r in rows if r[0] == c for k in (1, 2) if r[k] is not None} for c in customers}
    own = np.array([sum(r[0] == c and r[3] is True for r in rows) for c in customers], float)
    spread = np.zeros((len(customers), len(customers)))
    for ident in set().union(*has.values()):
        holders = [i for i, c in enumerate(customers) if ident in has[c]]
        for d in holders:
            spread[holders, d] += 1 / len(holders) / len(has[customers[d]])
    expected = np.linalg.solve(np.eye(len(customers)) - spread / 2, own / 2)
    found = fraud_exposure(spark.createDataFrame(rows, "customer_id long, device_id string, ip_address string, is_fraud boolean"))
    found = {r.customer_id: (r.own_fraud, r.exposure) for r in found.collect()}
    assert sorted(found) == customers
    for c, fraud, exposure in zip(customers, own, expected, strict=True):
        assert found[c][0] == fraud and found[c][1] == pytest.approx(exposure, rel=1e-3, abs=0)
    assert found[301][1] == found[105][1] == 0 < found[211][1]


def test_tokens_are_keyed_digests(spark, sf001):
    raw = jobs.raw_transactions(jobs.landing(spark, sf001))
    kinds = {"customer": "customer_id", "email": "customer_email", "device": "device_id", "ip": "ip_address"}
    rows = {r.transaction_key: r for r in latest_transactions(raw, PRIVACY_INPUTS).collect()}
    tokens = pseudonymised_transactions(raw, "made-up secret").collect()
    assert len(tokens) == len(rows) > 0
    for t in tokens:
        for kind, column in kinds.items():
            value = rows[t.transaction_key][column]
            if value is not None:
                value = str(value).strip().lower() if kind == "email" else str(value)
                value = hmac.new(b"made-up secret", f"{kind}:{value}".encode(), hashlib.sha256).hexdigest()
            assert t[f"{kind}_token"] == value


def test_another_secret_gives_other_tokens_and_none_shows_in_a_plan(spark, sf001, capsys):
    raw = jobs.raw_transactions(jobs.landing(spark, sf001))
    one, two = (pseudonymised_transactions(raw, s * 40) for s in "ab")
    assert one.join(two, "customer_token").isEmpty()
    one.explain("extended")
    plan = capsys.readouterr().out
    # The inner pad of this secret is a row of W, 57 in hexadecimal.
    assert "inner_pad" in plan and "57" * 8 not in plan and "W" * 8 not in plan and "a" * 8 not in plan
    with pytest.raises(ValueError):
        pseudonymised_transactions(raw, "")


def test_equal_means_are_no_change(spark):
    fact = "transaction_id string, customer_id long, is_fraud boolean, fraud_score decimal(18,2), transaction_timestamp timestamp_ntz"
    at = F.lit("2026-03-01 00:00:00").cast("timestamp_ntz")
    facts = lambda rows: spark.createDataFrame([(*r, None) for r in rows], fact).withColumn("transaction_timestamp", at)
    # Customer 1 has a mean of 0.1 both times, as 0.1 / 1 and as 0.3 / 3; null ids leave the counts as they are.
    before = facts([("a", 1, False, D("0.1")), ("b", 2, False, D("1"))])
    after = facts([("a", 1, False, D("0.1")), (None, 1, False, D("0.1")), (None, 1, False, D("0.1")), ("b", 2, False, D("2")), ("c", 4, True, None)])
    customers = lambda *ids: spark.createDataFrame([(i,) for i in ids], "customer_id long")
    changes = fraud_summary_changes((customers(1, 2, 3, None), before), (customers(1, 2, 3, None, 4), after))
    assert {r.customer_id: (r.change, r.avg_fraud_score) for r in changes.collect()} == {2: ("changed", 2.0), 4: ("new", None)}
    sent = {bytes(r.key): json.loads(r.value) for r in changes_as_json(changes).collect()}
    assert sent[b"4"]["total_fraud"] == 1 and sent[b"4"]["change"] == "new"


def test_changes_turn_the_summary_before_into_the_one_after(spark, sf01):
    changes = jobs.publish_fraud_summary_changes_job(spark, sf01)
    models = jobs._incremental_marts(spark, sf01, jobs.PREVIOUS_AS_OF, jobs.LOAD_TIME)
    before = jobs.marts.customer_fraud_summary(models["before"]["dim_customer"], models["before"]["fct_transactions"])
    after = jobs.marts.customer_fraud_summary(models["dim_customer"], jobs.fct_transactions_insert_new_job(spark, sf01))
    plain = lambda df: {r[0]: (r[1], r[2], None if r[3] is None else round(r[3], 9), r[4]) for r in df.collect()}
    before, after, sent = plain(before), plain(after), plain(changes.drop("change"))
    assert before | sent == after and 0 < len(sent) < len(after)
    assert not [k for k in sent if k in before and before[k] == after[k]]
