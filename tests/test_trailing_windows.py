"""Trailing windows of one very active customer, against sorted look-ups."""

import random
from bisect import bisect_left
from datetime import datetime, timedelta
from decimal import Decimal

from ledgerline.plans.analytics import recomputed_customer_activity


def test_one_busy_customer(spark):
    draw = random.Random(3)
    start = datetime(2026, 3, 1)
    times = sorted(start + timedelta(seconds=draw.randrange(20 * 86400)) for _ in range(20000))
    rows = [(str(i), 1, t, Decimal(i % 97), None, None) for i, t in enumerate(times)]
    latest = spark.createDataFrame(
        rows,
        "transaction_key string, customer_id bigint, transaction_timestamp timestamp_ntz, transaction_amount decimal(18,2), "
        "transaction_count_last_7d int, average_transaction_amount_last_7d decimal(18,2)",
    )
    sums = [0]
    for r in rows:
        sums.append(sums[-1] + int(r[3]))
    for r in recomputed_customer_activity(latest).collect():
        now = bisect_left(times, r.transaction_timestamp)
        day, week = (bisect_left(times, r.transaction_timestamp - timedelta(days=d)) for d in (1, 7))
        assert (r.computed_count_24h, r.computed_count_7d) == (now - day, now - week)
        assert r.computed_avg_7d == ((sums[now] - sums[week]) / (now - week) if now > week else None)
