"""Repairs and cleaning of landing, a rebuild of the marts alone, and features that never look ahead."""

import tempfile

from pyspark.sql import functions as F
from ledgerline.operators.asof import totals_before
from ledgerline.plans.features import FEATURE_INPUTS, point_in_time_features
from ledgerline.plans.latest import latest_transactions
from ledgerline.plans.raw import raw_transactions
from ledgerline.plans.refresh import multiset_drift
from ledgerline.plans.topic import landing_topic_reconciliation


def test_totals_before_match_a_plain_loop(spark):
    rows = [(i, None if i % 11 == 0 else i % 3, i * i % 97, i * 7 % 101 if i % 4 else None) for i in range(200)]
    df = spark.createDataFrame(rows, "i int, k int, at long, known long")
    known = (F.col("known"), {"n": F.lit(1), "top": F.col("i")})
    for stretch in (1, 10, 1000):
        got = totals_before(df, "k", F.col("at"), [known], {"n": F.sum, "top": F.max}, stretch).collect()
        want = {}
        for i, k, at, _ in rows:
            earlier = [r[0] for r in rows if r[1] == k and r[3] is not None and r[3] < at]
            want[i] = (len(earlier) or None, max(earlier, default=None))
        assert {r.i: (r.n, r.top) for r in got} == want
