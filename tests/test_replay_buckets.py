"""Replaying logged runs gives the same tables whether staging merges rewrite
whole tables or only the key buckets a batch touches."""

import os
import tempfile

from ledgerline import jobs
from ledgerline.plans.refresh import applied_runs, multiset_drift, replay
from ledgerline.schema import TABLE_NAMES
from ledgerline.sources.tables import read_table
from ledgerline.sources.warehouse import Warehouse


def test_key_buckets_do_not_change_results(spark, sf001):
    runs = applied_runs(read_table(spark, sf001, "refresh_runs"))[:4]
    landing = jobs.landing(spark, sf001)
    results = []
    for buckets in (1, 8):
        wh = Warehouse(spark, tempfile.mkdtemp(prefix=f"replay-{buckets}-"), register=False, upsert_buckets=buckets)
        results.append(replay(spark, landing, runs, wh))
    (whole, whole_reports), (bucketed, bucketed_reports) = results
    assert [r.row_counts for r in whole_reports] == [r.row_counts for r in bucketed_reports]
    assert [r.marks for r in whole_reports] == [r.marks for r in bucketed_reports]
    for name in TABLE_NAMES:
        drift = multiset_drift(whole.table(name), bucketed.table(name), ignore=()).first()
        assert (drift.only_left, drift.only_right) == (0, 0), name
    assert os.path.isdir(bucketed.warehouse.locations["stg_transactions"])
