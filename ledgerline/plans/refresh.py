"""Refresh runs: bring the raw, staging and mart tables up to date.

A full refresh rebuilds every table from the visible landing rows. An
incremental refresh appends the newly visible landing rows to the raw table
(the same rows a whole rebuild would add, without reparsing history), moves
each staging table past its own high-water mark, rewrites changed customers,
appends unseen devices, merchants and facts, and republishes the summary
view. Every table is written before the next layer reads it, dimensions
before the fact, so a failed run leaves the previous tables readable.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.casts import timestamp_literal
from ledgerline.operators.incremental import FLOOR, require_rows, upsert
from ledgerline.plans import marts, staging
from ledgerline.plans.raw import parse_landing, raw_from_parsed, rejects_from_parsed
from ledgerline.schema import LAYER_OF, RAW_COLUMNS, SUMMARY_VIEW, TABLE_NAMES
from ledgerline.sources.tables import visible_at
from ledgerline.sources.warehouse import ASIDE, Warehouse

STAGING_INCREMENTAL = ["stg_transactions", "stg_behavior", "stg_customers", "stg_devices"]
# Raw rows are stored by arrival date so a mark prunes whole folders.
RAW_PARTITION = "received_date"
# Failed values of the rows that the raw table sets aside.
REJECTED = "_rejected"
# Staging tables of events, which grow for ever; stored by arrival date too.
STORED_BY_DATE = ("stg_transactions", "stg_behavior")
# The landing table as parsed once for several refreshes.
PARSED_LANDING = "parsed_landing"
# Storage bucket of a staging row's merge key (see Warehouse.upsert_buckets).
KEY_BUCKET = "key_bucket"


@dataclass
class RunReport:
    """What one refresh run did: rows per table afterwards, and marks used."""

    run_id: int
    started_at: str
    full_refresh: bool
    row_counts: dict[str, int] = field(default_factory=dict)
    # staging table -> (mark or None on a full build, raw rows that passed it)
    marks: dict[str, tuple[str | None, int]] = field(default_factory=dict)


class RefreshPipeline:
    """Keeps one warehouse's tables current, one run at a time."""

    def __init__(self, spark: SparkSession, warehouse: Warehouse):
        self.spark = spark
        self.warehouse = warehouse
        # Newest load of the fact -> loads of the staged transactions that it holds.
        self._in_fact: dict[str, list[str]] = {}

    # ------------------------------------------------------------ table access

    def table(self, name: str, leave_out: Collection[str] = ()) -> DataFrame:
        """The table's rows, but those of the loads to leave out, without its storage-only partition columns."""
        return _rows_of(self.warehouse, name, leave_out)

    # ------------------------------------------------------- keyed staging

    def _bucket(self, name: str) -> Column:
        key = staging.MERGE_KEYS[name]
        return F.pmod(F.xxhash64(F.col(key)), F.lit(self.warehouse.upsert_buckets)).cast("int")

    def _stored_form(self, name: str, df: DataFrame) -> tuple[DataFrame, list[str]]:
        """The rows with the column that their table is stored by, if any: a key bucket or the arrival date."""
        if self.warehouse.upsert_buckets > 1:
            return df.withColumn(KEY_BUCKET, self._bucket(name)), [KEY_BUCKET]
        if name in STORED_BY_DATE:
            return _by_arrival_date(df), [RAW_PARTITION]
        return df, []

    def _replace_staging(self, name: str, df: DataFrame) -> DataFrame:
        rows, partitions = self._stored_form(name, df)
        self.warehouse.replace(name, rows, partition_by=partitions)
        return self.table(name)

    def _merge_staging(self, name: str, previous: DataFrame, batch: DataFrame) -> DataFrame:
        """Merge a batch into a staging table.

        Only the key buckets or dates that hold rows of the batch's keys are
        rewritten: those rows give way to the batch, the others go along. To
        find them, the keys are all that is read of the stored table.
        """
        delta, partitions = self._stored_form(name, staging.merge_delta(name, batch))
        if not partitions:
            return self.warehouse.replace(name, staging.STEP_BUILDERS[name](previous, batch))
        key, [by] = staging.MERGE_KEYS[name], partitions
        stored, keys = self.warehouse.read(name), delta.select(key).where(F.col(key).isNotNull()).distinct()
        # At most one value for each bucket or day.
        touched = [r[0] for r in stored.select(key, by).join(keys, key, "left_semi").select(by).distinct().collect()]
        missing = F.col(by).isNull() if None in touched else F.lit(False)
        rows = upsert(stored.where(F.col(by).isin([v for v in touched if v is not None]) | missing), delta.select(*stored.columns), key) if touched else delta
        self.warehouse.replace_partitions(name, rows, touched)
        return self.table(name)

    def tables(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in TABLE_NAMES}

    def summary(self) -> DataFrame:
        """The published summary view over the current marts tables."""
        sql = marts.SUMMARY_VIEW_SQL.format(
            dim_customer=self.warehouse.qualified("dim_customer"),
            fct_transactions=self.warehouse.qualified("fct_transactions"),
        )
        if self.warehouse.register:
            return self.warehouse.publish_view(SUMMARY_VIEW, "marts", sql)
        return marts.customer_fraud_summary(self.table("dim_customer"), self.table("fct_transactions"))

    # ------------------------------------------------------------------- raw

    def _store_raw(self, landing_rows: DataFrame, append: bool) -> None:
        """Flatten landing rows, unless they are parsed already; good rows go to raw, failed values to rejects.

        One write stores all rows, those with failed values set aside, so that
        nothing is parsed twice or held in memory between two writes.
        """
        parsed = landing_rows if "rejected" in landing_rows.columns else parse_landing(landing_rows)
        store = self.warehouse.append if append else self.warehouse.replace
        if append and ASIDE not in self.warehouse.partitions["raw_transactions"]:
            # A table that an earlier version stored has no place for other rows.
            store("raw_transactions", _by_arrival_date(raw_from_parsed(parsed)))
            store("raw_transactions_rejects", rejects_from_parsed(parsed))
            return
        rows = _by_arrival_date(parsed).withColumn(ASIDE, F.size("rejected") > 0).withColumnRenamed("rejected", REJECTED)
        store("raw_transactions", rows, *([] if append else [[RAW_PARTITION, ASIDE]]))
        failed = self.warehouse.set_aside("raw_transactions").withColumnRenamed(REJECTED, "rejected")
        store("raw_transactions_rejects", rejects_from_parsed(failed))

    def _raw_since(self, mark: str) -> DataFrame:
        """Raw rows that arrived strictly after ``mark``; the date predicate prunes folders."""
        raw = self.warehouse.read("raw_transactions")
        cutoff = timestamp_literal(mark)
        return raw.where((F.col(RAW_PARTITION) >= F.to_date(cutoff)) & (F.col("received_at") > cutoff)).select(
            *RAW_COLUMNS
        )

    # ------------------------------------------------------------------ runs

    def full_refresh(
        self, landing: DataFrame, started_at: str | None, load_time: str, run_id: int = 0, count: bool = True
    ) -> RunReport:
        """Rebuild every table from the landing rows visible at ``started_at``.

        With ``count`` the report carries every table's row count (one job).
        """
        visible = visible_at(landing, started_at)
        require_rows(visible)
        report = RunReport(run_id, started_at or load_time, True)
        self._store_raw(visible, append=False)
        raw = self.table("raw_transactions")
        stg = in_parallel(
            {
                name: (lambda n=name, b=build: self._replace_staging(n, b(raw)))
                for name, build in staging.FULL_BUILDERS.items()
            }
        )
        merchants = {"stg_merchants": lambda: self.warehouse.replace("stg_merchants", staging.stg_merchants(stg["stg_transactions"]))}
        self._replace_marts(stg, load_time, merchants)
        if count:
            report.row_counts = self.count_tables()
            visible_raw = report.row_counts["raw_transactions"]
            report.marks = {name: (None, visible_raw) for name in STAGING_INCREMENTAL}
        return report

    def _replace_marts(self, stg: dict[str, DataFrame], load_time: str, beside: dict[str, Callable[[], DataFrame]]) -> None:
        """Replace every mart table from these staging tables, the other writes at the same time as the dimensions."""
        build = {
            "dim_customer": lambda: marts.dim_customer_full(stg["stg_customers"], load_time),
            "dim_device": lambda: marts.dim_device_full(stg["stg_devices"]),
            "dim_merchant": lambda: marts.dim_merchant_full(stg["stg_transactions"]),
        }
        written = in_parallel(beside | {name: (lambda n=name, b=b: self.warehouse.replace(n, b())) for name, b in build.items()})
        staged = self.warehouse.loads["stg_transactions"]
        # The fact is written only after the dimensions it looks up.
        self.warehouse.replace(
            "fct_transactions",
            marts.fct_transactions_full(stg["stg_transactions"], written["dim_customer"], written["dim_merchant"]),
        )
        self._in_fact = {self.warehouse.loads["fct_transactions"][-1]: staged}

    def rebuild_marts(self, load_time: str) -> None:
        """Replace the marts layer whole from the stored staging tables; raw and staging tables aren't touched.

        An insert-only fact never shows a correction that has reached staging.
        This brings it in, without parsing or staging anything again.
        """
        self._replace_marts({name: self.table(name) for name in ("stg_transactions", "stg_customers", "stg_devices")}, load_time, {})

    def incremental_refresh(
        self,
        landing: DataFrame,
        new_landing: DataFrame,
        load_time: str,
        run_id: int = 0,
        started_at: str | None = None,
        null_safe: bool = False,
    ) -> RunReport:
        """Apply one incremental run.

        ``landing`` is the whole visible landing table (for the gate) and
        ``new_landing`` the rows that became visible since the last run.
        """
        report = RunReport(run_id, started_at or load_time, False)
        self.refresh_raw(landing, new_landing)
        report.marks = self.refresh_staging()
        self.refresh_marts(load_time, null_safe)
        report.row_counts = self.count_tables()
        return report

    def refresh_raw(self, landing: DataFrame, new_landing: DataFrame) -> None:
        """The raw layer alone: pass the gate over the whole landing table, then append the new rows."""
        require_rows(landing)
        self._store_raw(new_landing, append=True)

    def refresh_staging(self) -> dict[str, tuple[str, int]]:
        """The staging layer alone: merge the stored raw rows past each table's own mark.

        Returns each table's mark and the rows that passed it.
        """
        previous = {name: self.table(name) for name in STAGING_INCREMENTAL}
        marks = _one_row_each({name: df.agg(F.max("received_at").cast("string")) for name, df in previous.items()})
        marks = {name: mark or FLOOR for name, mark in marks.items()}
        batches = {name: self._raw_since(mark) for name, mark in marks.items()}

        def merge(name: str) -> None:
            merged = self._merge_staging(name, previous[name], batches[name])
            if name == "stg_transactions":
                self.warehouse.replace("stg_merchants", staging.stg_merchants(merged))

        tasks = {name: (lambda n=name: merge(n)) for name in STAGING_INCREMENTAL}
        tasks["rows"] = lambda: _one_row_each({name: b.agg(F.count(F.lit(1))) for name, b in batches.items()})
        rows = in_parallel(tasks)["rows"]
        return {name: (marks[name], int(rows[name])) for name in STAGING_INCREMENTAL}

    def refresh_marts(self, load_time: str, null_safe: bool = False, staged: Warehouse | None = None) -> None:
        """The marts layer alone: bring it up to the stored staging tables, stored facts as they are.

        Merchants and facts that are missing can only be in loads of the staged
        transactions that came after the fact's newest one. If that isn't known,
        as after a failed refresh or a restart, all staged transactions are compared.
        ``staged`` holds the staging tables, if not as they are now.
        """
        staged = staged or self.warehouse
        stored = {name: self.table(name) for name in ("dim_customer", "dim_device", "dim_merchant", "fct_transactions")}
        stg = {name: _rows_of(staged, name) for name in ("stg_customers", "stg_devices")}
        loads = staged.loads["stg_transactions"]
        fresh = _rows_of(staged, "stg_transactions", self._in_fact.get(self.warehouse.loads["fct_transactions"][-1], ()))
        built = in_parallel(
            {
                "dim_customer": lambda: self.warehouse.replace(
                    "dim_customer", marts.dim_customer_scd1(stored["dim_customer"], stg["stg_customers"], load_time, null_safe)
                ),
                "dim_device": lambda: self.warehouse.append(
                    "dim_device", marts.dim_device_new_rows(stored["dim_device"], stg["stg_devices"])
                ),
                "dim_merchant": lambda: self.warehouse.append(
                    "dim_merchant", marts.dim_merchant_new_rows(stored["dim_merchant"], fresh)
                ),
            }
        )
        # The fact is appended only after the dimensions it looks up are written.
        known = stored["fct_transactions"].join(fresh.select("transaction_id"), "transaction_id", "left_semi")
        self.warehouse.append("fct_transactions", marts.fct_new_rows(known, fresh, built["dim_customer"], built["dim_merchant"]))
        self._in_fact = {self.warehouse.loads["fct_transactions"][-1]: loads}

    def count_tables(self, staged: Warehouse | None = None) -> dict[str, int]:
        """Rows of every table, and of the summary view, in one Spark job; the layers before the marts as in ``staged``."""
        holder = {name: self.warehouse if LAYER_OF[name] == "marts" else staged or self.warehouse for name in TABLE_NAMES}
        frames = {name: _rows_of(holder[name], name).agg(F.count(F.lit(1))) for name in TABLE_NAMES}
        frames[SUMMARY_VIEW] = self.table("dim_customer").agg(F.count_distinct("customer_id") + F.max(
            F.when(F.col("customer_id").isNull(), 1).otherwise(0)
        ))
        return {name: int(n or 0) for name, n in _one_row_each(frames).items()}


def _rows_of(warehouse: Warehouse, name: str, leave_out: Collection[str] = ()) -> DataFrame:
    df = warehouse.read(name, leave_out)
    if name == "raw_transactions":
        return df.select(*RAW_COLUMNS)
    return df.drop(*warehouse.partitions.get(name, []))


def _by_arrival_date(df: DataFrame) -> DataFrame:
    """The rows with their arrival date, each date in few tasks and so in few files, a large date in several."""
    if RAW_PARTITION in df.columns:  # read from a table that is stored this way
        return df
    return df.withColumn(RAW_PARTITION, F.to_date("received_at")).hint("rebalance", RAW_PARTITION)


def in_parallel(tasks: dict[str, Callable[[], DataFrame]]) -> dict[str, DataFrame]:
    """Run independent table writes as concurrent Spark jobs; returns name -> result.

    Tables of one layer do not read each other, so their jobs can share the
    cluster instead of queueing behind one another. The first failure is
    raised after all writes have finished.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(tasks))) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
    return {name: future.result() for name, future in futures.items()}


def _one_row_each(frames: dict[str, DataFrame]) -> dict[str, object]:
    """Evaluate several one-value frames in a single job; returns name -> value."""
    tagged = [df.select(F.lit(name).alias("name"), F.col(df.columns[0]).cast("string").alias("value")) for name, df in frames.items()]
    union = tagged[0]
    for frame in tagged[1:]:
        union = union.unionByName(frame)
    return {row["name"]: row["value"] for row in union.collect()}


# ----------------------------------------------------------------- replaying


@dataclass
class LoggedRun:
    run_id: int
    started_at: str
    full_refresh: bool


def applied_runs(refresh_runs: DataFrame) -> list[LoggedRun]:
    """Successful runs in run order; the run log is small control metadata."""
    rows = (
        refresh_runs.where(F.col("state") == "success")
        .select("run_id", F.col("started_at").cast("timestamp_ntz").cast("string").alias("s"), "full_refresh")
        .orderBy("run_id")
        .collect()
    )
    return [LoggedRun(int(r["run_id"]), r["s"], bool(r["full_refresh"])) for r in rows]


def replay(
    spark: SparkSession, landing: DataFrame, runs: list[LoggedRun], warehouse: Warehouse
) -> tuple[RefreshPipeline, list[RunReport]]:
    """Apply logged runs in order over a fixed landing table.

    A run started at S sees landing rows with ``received_at <= S`` or none.
    The first applied run and every logged full refresh rebuild everything;
    other runs are incremental, their new landing rows being those that
    arrived after the previous run's start and no later than their own.
    The landing table is parsed once for all runs and stored by arrival date,
    so that a run reads little more than its new rows.
    """
    pipeline = RefreshPipeline(spark, warehouse)
    parsed = warehouse.replace(PARSED_LANDING, _by_arrival_date(parse_landing(landing)), partition_by=[RAW_PARTITION])
    reports: list[RunReport] = []
    previous_start: str | None = None

    def refresh_marts(report: RunReport, staged: Warehouse) -> None:
        pipeline.refresh_marts(report.started_at, staged=staged)
        report.row_counts = pipeline.count_tables(staged)

    # The marts of a run are written while the next run is staged.
    with ThreadPoolExecutor(max_workers=1) as behind:
        marts_written: Future | None = None
        for i, run in enumerate(runs):
            if i == 0 or run.full_refresh:
                if marts_written:
                    marts_written.result()
                reports.append(pipeline.full_refresh(parsed, run.started_at, run.started_at, run.run_id))
            else:
                after, until = timestamp_literal(previous_start), timestamp_literal(run.started_at)
                new_rows = parsed.where(F.col(RAW_PARTITION).between(F.to_date(after), F.to_date(until)))
                new_rows = new_rows.where((F.col("received_at") > after) & (F.col("received_at") <= until))
                report = RunReport(run.run_id, run.started_at, False)
                pipeline.refresh_raw(visible_at(parsed, run.started_at), new_rows)
                report.marks = pipeline.refresh_staging()
                if marts_written:
                    marts_written.result()
                marts_written = behind.submit(refresh_marts, report, warehouse.as_now())
                reports.append(report)
            previous_start = run.started_at
        if marts_written:
            marts_written.result()
    return pipeline, reports


def row_counts_frame(spark: SparkSession, reports: list[RunReport]) -> DataFrame:
    rows = [(r.run_id, name, n) for r in reports for name, n in r.row_counts.items()]
    return spark.createDataFrame(rows, "run_id bigint, table_name string, row_count bigint")


def marks_frame(spark: SparkSession, reports: list[RunReport]) -> DataFrame:
    rows = [(r.run_id, name, mark, n) for r in reports for name, (mark, n) in r.marks.items()]
    return spark.createDataFrame(rows, "run_id bigint, table_name string, mark string, batch_rows bigint").select(
        "run_id", "table_name", F.col("mark").cast("timestamp_ntz").alias("mark"), "batch_rows"
    )


def multiset_drift(left: DataFrame, right: DataFrame, ignore: tuple[str, ...] = ("load_date",)) -> DataFrame:
    """Rows only one side has, after removing matching rows one for one.

    Both sides are tagged, unioned and grouped by every compared column, so
    NULLs compare as values and each distinct row is counted on both sides
    in one aggregation, with no join. The same pass counts each side's rows.
    """
    cols = [c for c in left.columns if c not in ignore]
    tagged = left.select(*cols, F.lit(1).alias("_l"), F.lit(0).alias("_r")).unionByName(
        right.select(*cols, F.lit(0).alias("_l"), F.lit(1).alias("_r"))
    )
    counted = tagged.groupBy(*cols).agg(F.sum("_l").alias("l"), F.sum("_r").alias("r"))
    return counted.agg(
        F.coalesce(F.sum("l"), F.lit(0)).cast("bigint").alias("left_rows"),
        F.coalesce(F.sum("r"), F.lit(0)).cast("bigint").alias("right_rows"),
        F.coalesce(F.sum(F.greatest(F.col("l") - F.col("r"), F.lit(0))), F.lit(0)).cast("bigint").alias("only_left"),
        F.coalesce(F.sum(F.greatest(F.col("r") - F.col("l"), F.lit(0))), F.lit(0)).cast("bigint").alias("only_right"),
    )
