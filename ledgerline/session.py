"""Spark session settings and the shared work folder.

Jobs that write intermediate tables, stream checkpoints or lineage cuts put
them under the cluster's shared checkpoint folder (``spark.checkpoint.dir``),
never on a machine-local path, so an executor or driver restart finds them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC for zoneless times, ANSI casts, adaptive
# execution with skew-join splitting and partition coalescing. A JSON object
# that repeats a key is read with its last value, as most parsers do.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def build_session(
    master: str | None = None,
    app_name: str = "ledgerline",
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    ``checkpoint_dir`` is applied only when the cluster has not named one.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if master:
        builder = builder.master(master)
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir and shared_root(spark) is None:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def apply_settings(spark: SparkSession) -> None:
    """Apply the runtime SQL settings to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        if key.startswith("spark.sql."):
            spark.conf.set(key, value)


def shared_root(spark: SparkSession) -> str | None:
    """The cluster's shared checkpoint folder, or None when none is set."""
    conf_dir = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        # getCheckpointDir() appends a per-application folder; its parent is
        # the folder that was configured.
        return current.rstrip("/").rsplit("/", 1)[0]
    return None


def work_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared checkpoint folder."""
    root = shared_root(spark)
    if root is None:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir (or call setCheckpointDir) "
            "to a location every executor can reach"
        )
    return f"{root}/ledgerline/{job}-{uuid.uuid4().hex[:12]}"
