"""The replay of logged refresh runs checked against the same runs applied in DuckDB.

DuckDB applies every logged run as plain SQL statements, table by table,
materialising each run's tables before the next run reads them. Per-run row
counts, high-water marks and the final fraud summary must agree.
"""

import os
import tempfile

import duckdb
import pytest

from ledgerline import jobs
from ledgerline.operators.incremental import FLOOR
from ledgerline.plans.marts import full_model_ctes, incremental_step_ctes
from ledgerline.plans.raw import RAW_TRANSACTIONS_CTE
from ledgerline.plans.refresh import applied_runs, replay
from ledgerline.sources.tables import read_table
from ledgerline.sources.warehouse import Warehouse
from ledgerline.schema import SUMMARY_VIEW, TABLE_NAMES

STAGING = ["stg_transactions", "stg_behavior", "stg_customers", "stg_devices"]


def _duckdb_replay(folder, limit):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW landing_all AS SELECT * FROM read_parquet('{folder}/landing_messages.parquet')")
    runs = con.execute(
        f"SELECT run_id, CAST(started_at AS VARCHAR), full_refresh FROM read_parquet('{folder}/refresh_runs.parquet')"
        " WHERE state = 'success' ORDER BY run_id"
    ).fetchall()[:limit]
    counts, marks = {}, {}
    for i, (run_id, start, full) in enumerate(runs):
        con.execute(
            "CREATE OR REPLACE VIEW landing_messages AS SELECT * FROM landing_all"
            f" WHERE received_at IS NULL OR received_at <= TIMESTAMP '{start}'"
        )
        con.execute("CREATE OR REPLACE TABLE raw_run AS " + RAW_TRANSACTIONS_CTE + "SELECT * FROM raw_transactions")
        con.execute("CREATE OR REPLACE VIEW raw_transactions AS SELECT * FROM raw_run")
        if i == 0 or full:
            for t in TABLE_NAMES[1:]:
                if t == "stg_merchants":
                    sql = "SELECT DISTINCT merchant_id, merchant_category FROM new_stg_transactions"
                else:
                    sql = f"SELECT * FROM new_{t}"
                con.execute(
                    f"CREATE OR REPLACE TABLE {t} AS WITH {full_model_ctes('raw_transactions', 'new_', start)} {sql}"
                )
            raw_rows = con.execute("SELECT COUNT(*) FROM raw_run").fetchone()[0]
            marks[run_id] = {t: (None, raw_rows) for t in STAGING}
        else:
            for t in TABLE_NAMES[1:]:
                con.execute(f"CREATE OR REPLACE TABLE prev_{t} AS SELECT * FROM {t}")
            marks[run_id] = {}
            for t in STAGING:
                mark = con.execute(f"SELECT CAST(MAX(received_at) AS VARCHAR) FROM prev_{t}").fetchone()[0] or FLOOR
                n = con.execute(f"SELECT COUNT(*) FROM raw_run WHERE received_at > TIMESTAMP '{mark}'").fetchone()[0]
                marks[run_id][t] = (mark, n)
            for t in TABLE_NAMES[1:]:
                con.execute(f"CREATE OR REPLACE TABLE {t} AS WITH {incremental_step_ctes(start)} SELECT * FROM cur_{t}")
        counts[run_id] = {t: con.execute(f"SELECT COUNT(*) FROM {t}").fetchone()[0] for t in TABLE_NAMES[1:]}
        counts[run_id]["raw_transactions"] = con.execute("SELECT COUNT(*) FROM raw_run").fetchone()[0]
        counts[run_id][SUMMARY_VIEW] = con.execute("SELECT COUNT(DISTINCT customer_id) + MAX(CASE WHEN customer_id IS NULL THEN 1 ELSE 0 END) FROM dim_customer").fetchone()[0]
    summary = con.execute(
        """
        SELECT c.customer_id, COUNT(f.transaction_id), COUNT(*) FILTER (WHERE f.is_fraud),
               SUM(f.fraud_score)::DOUBLE / NULLIF(COUNT(f.fraud_score), 0), MAX(f.transaction_timestamp)
        FROM dim_customer c LEFT JOIN fct_transactions f ON f.customer_id = c.customer_id
        GROUP BY c.customer_id
        """
    ).fetchall()
    return counts, marks, summary


@pytest.mark.parametrize("folder", ["sf0.001"])
def test_replay_matches_duckdb(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    # The first eleven applied runs include a second logged full refresh.
    runs = applied_runs(read_table(spark, path, "refresh_runs"))[:11]
    assert any(r.full_refresh for r in runs[1:])
    counts, marks, summary = _duckdb_replay(path, len(runs))
    warehouse = Warehouse(spark, tempfile.mkdtemp(prefix="replay-check-"), register=False)
    pipeline, reports = replay(spark, jobs.landing(spark, path), runs, warehouse)
    assert [r.run_id for r in reports] == list(counts)
    for report in reports:
        assert report.row_counts == counts[report.run_id], report.run_id
        assert report.marks == marks[report.run_id], report.run_id
    got = sorted((tuple(r) for r in pipeline.summary().collect()), key=repr)
    assert got == sorted(summary, key=repr)
