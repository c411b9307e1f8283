"""Batch views of the payment topic: decoding, consumer positions, backlog,
rejects, bounded ingest batches and reconciliation against the landing table.

A topic export has the Kafka source's columns (topic, partition, offset,
value, timestamp); a record is identified by (topic, partition, offset) and
an export may hold byte-identical copies of a record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.casts import utc_instant
from ledgerline.functions.json import canonical_json, json_kind
from ledgerline.operators.partitioning import filter_barrier

RECORD_KEY = ["topic", "partition", "offset"]
MAIN_GROUP = "landing_main"


def distinct_records(topic: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset); copies of a record are identical."""
    return topic.dropDuplicates(RECORD_KEY)


def decoded_text(value: Column) -> Column:
    """The record value as UTF-8 text: NULL when absent or not valid UTF-8."""
    text = value.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def decode_messages(topic: DataFrame) -> DataFrame:
    """Every distinct record decoded to text and classified by JSON kind."""
    records = distinct_records(topic).select(*RECORD_KEY, decoded_text(F.col("value")).alias("text"))
    return records.select(*RECORD_KEY, "text", json_kind("text").alias("json_kind"))


def group_positions(positions: DataFrame, group_id: str = MAIN_GROUP) -> DataFrame:
    """One stored position per (topic, partition) for one consumer group.

    A consumer group stores one row per partition, so this is bounded by the
    topic's partition count, not by the data; it is broadcast to the records.
    """
    return (
        positions.where(F.col("group_id") == group_id)
        .groupBy("topic", "partition")
        .agg(F.max("committed_offset").alias("committed_offset"))
    )


def unread_records(topic: DataFrame, positions: DataFrame, group_id: str = MAIN_GROUP) -> DataFrame:
    """Distinct records at or after the group's stored position; every retained
    record of a partition where the group has no position."""
    stored = F.broadcast(group_positions(positions, group_id))
    joined = topic.join(stored, ["topic", "partition"], "left")
    unread = joined.where(F.col("committed_offset").isNull() | (F.col("offset") >= F.col("committed_offset")))
    return distinct_records(unread.drop("committed_offset"))


def unread_until(
    topic: DataFrame, positions: DataFrame, before: str | None = None, group_id: str = MAIN_GROUP
) -> DataFrame:
    """Unread records up to each partition's last one produced before a moment (naive UTC); all of them without one.

    Offsets decide, not times: an earlier offset with a later time is taken too,
    so the records taken are always a stretch that the next run goes on from.
    """
    unread = unread_records(topic, positions, group_id)
    if before is not None:
        last = topic.where(F.col("timestamp") < utc_instant(before)).groupBy("topic", "partition").agg(F.max("offset").alias("last"))
        unread = unread.join(F.broadcast(last), ["topic", "partition"]).where("offset <= last").drop("last")
    return unread.select(*topic.columns)


def start_offsets(
    topic: DataFrame, positions: DataFrame, group_id: str, joined_at: str, start: str = "latest"
) -> DataFrame:
    """Where a consumer group begins in each topic and partition: (topic, partition, start_offset).

    A stored position counts while the topic still retains it, or if it is the
    next offset to come. Elsewhere ``start`` decides: ``earliest`` is the first
    retained record, ``latest`` the first one after those produced before
    ``joined_at`` (naive UTC).
    """
    if start not in ("earliest", "latest"):
        raise ValueError(f"start must be 'earliest' or 'latest', not {start!r}")
    before = F.when(F.col("timestamp") < utc_instant(joined_at), F.col("offset"))
    ends = topic.groupBy("topic", "partition").agg(
        F.min("offset").alias("first"), F.max("offset").alias("last"), F.max(before).alias("before")
    )
    stored = F.col("committed_offset")
    end = F.coalesce(F.col("before") + 1, F.col("first")) if start == "latest" else F.col("first")
    chosen = F.when(stored.between(F.col("first"), F.col("last") + 1), stored).otherwise(end)
    return ends.join(F.broadcast(group_positions(positions, group_id)), ["topic", "partition"], "left").select(
        "topic", "partition", chosen.alias("start_offset")
    )


def take_next_batch(topic: DataFrame, positions: DataFrame, n: int = 100, group_id: str = MAIN_GROUP) -> DataFrame:
    """The first ``n`` unread records by offset, then partition, then topic.

    The ordered limit runs as a top-n in every partition and one small merge.
    """
    unread = unread_records(topic, positions, group_id)
    return unread.orderBy("offset", "partition", "topic").limit(n).select(
        "topic", "partition", "offset", "value", "timestamp"
    )


def advance_positions(positions: DataFrame, consumed: DataFrame, group_id: str = MAIN_GROUP) -> DataFrame:
    """Stored positions after consuming ``consumed``: next offset per partition.

    A position only moves forward; partitions not consumed keep their row.
    """
    moved = consumed.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("next_offset"))
    mine = positions.where(F.col("group_id") == group_id)
    others = positions.where(F.col("group_id") != group_id)
    merged = mine.join(moved, ["topic", "partition"], "full_outer").select(
        F.lit(group_id).alias("group_id"),
        "topic",
        "partition",
        F.greatest("committed_offset", "next_offset").alias("committed_offset"),
        F.when(F.col("next_offset").isNotNull(), F.localtimestamp()).otherwise(F.col("committed_at")).alias(
            "committed_at"
        ),
    )
    return others.select(*merged.columns).unionByName(merged)


def unread_backlog_by_partition(topic: DataFrame, positions: DataFrame) -> DataFrame:
    """Per consumer group and partition: where reading resumes and how much waits.

    Groups are few and fixed, so each group's start offsets become columns of
    one row per partition; the distinct offsets are then counted against all
    groups in a single aggregation instead of being paired with every group.
    """
    groups = [r["group_id"] for r in positions.select("group_id").distinct().orderBy("group_id").collect()]
    offsets = distinct_records(topic).select("topic", "partition", "offset")
    bounds = offsets.groupBy("topic", "partition").agg(
        F.min("offset").alias("earliest_offset"), F.max("offset").alias("latest_offset")
    )
    stored = positions.groupBy("topic", "partition").pivot("group_id", groups).agg(F.max("committed_offset"))
    per_partition = bounds.join(stored, ["topic", "partition"], "left")
    starts = {
        g: F.when(F.col(f"`{g}`") >= F.col("earliest_offset"), F.col(f"`{g}`")).otherwise(F.col("earliest_offset"))
        for g in groups
    }
    per_partition = per_partition.select(
        "topic",
        "partition",
        "earliest_offset",
        "latest_offset",
        *[F.col(f"`{g}`").alias(f"c{i}") for i, g in enumerate(groups)],
        *[starts[g].alias(f"s{i}") for i, g in enumerate(groups)],
    )
    counted = offsets.join(F.broadcast(per_partition), ["topic", "partition"]).groupBy("topic", "partition").agg(
        *[F.count(F.when(F.col("offset") >= F.col(f"s{i}"), 1)).alias(f"u{i}") for i in range(len(groups))]
    )
    wide = per_partition.join(counted, ["topic", "partition"])
    rows = [
        F.struct(
            F.lit(g).alias("group_id"),
            F.col("topic").alias("topic"),
            F.col("partition").alias("partition"),
            F.col(f"c{i}").alias("committed_offset"),
            F.col("earliest_offset").alias("earliest_offset"),
            F.col("latest_offset").alias("latest_offset"),
            F.coalesce(F.col(f"c{i}") < F.col("earliest_offset"), F.lit(False)).alias("out_of_range"),
            F.col(f"s{i}").alias("start_offset"),
            F.col(f"u{i}").cast("bigint").alias("unread"),
        )
        for i, g in enumerate(groups)
    ]
    return wide.select(F.inline(F.array(*rows)))


def reject_reason(value: Column) -> Column:
    """Why a record cannot be landed, or NULL when it can (any single JSON document)."""
    text = value.cast("string")
    return (
        F.when(value.isNull(), F.lit("null_value"))
        .when(F.length(value) == 0, F.lit("empty"))
        .when(~F.is_valid_utf8(text), F.lit("not_utf8"))
        .when(json_kind(text).isNull(), F.lit("not_json"))
    )


def quarantine_bad_records(topic: DataFrame, positions: DataFrame, group_id: str = MAIN_GROUP) -> DataFrame:
    """Unread records that cannot be landed, with the first reason that applies."""
    unread = unread_records(topic, positions, group_id)
    return (
        unread.withColumn("reason", reject_reason(F.col("value")))
        .where(F.col("reason").isNotNull())
        .select("topic", "partition", "offset", "value", "timestamp", "reason")
    )


def canonical_digest(text: Column) -> Column:
    """SHA-256 of the canonical form: equal JSON values get equal 64-character digests."""
    return F.sha2(canonical_json(text), 256)


def passed_records(topic: DataFrame, positions: DataFrame, group_id: str = MAIN_GROUP) -> DataFrame:
    """Distinct retained records below the group's position, with their text, whether it is an object, and its digest."""
    stored = F.broadcast(group_positions(positions, group_id))
    passed = distinct_records(topic.join(stored, ["topic", "partition"]).where("offset < committed_offset").drop("committed_offset"))
    text = passed.withColumn("message", decoded_text(F.col("value")))
    text = text.withColumn("is_object", F.coalesce(json_kind("message") == "object", F.lit(False)))
    return text.withColumn("canon", F.when(F.col("is_object"), canonical_digest(F.col("message"))))


def landed_digests(landing: DataFrame) -> DataFrame:
    """The distinct digests of the landed JSON objects.

    Records and landed messages meet on these, so a join shuffles 64 characters
    per row instead of whole messages.
    """
    objects = filter_barrier(landing).where(json_kind("message") == "object")
    return filter_barrier(objects.select(canonical_digest(F.col("message")).alias("canon"))).distinct()


def lost_records(topic: DataFrame, positions: DataFrame, landing: DataFrame, group_id: str = MAIN_GROUP) -> DataFrame:
    """Records that the group passed and that hold a JSON object equal to no landed one: record key and message."""
    passed = filter_barrier(passed_records(topic, positions, group_id)).where("is_object")
    return passed.join(landed_digests(landing), "canon", "left_anti").select(*RECORD_KEY, "message")


def landing_topic_reconciliation(
    topic: DataFrame, positions: DataFrame, landing: DataFrame, group_id: str = MAIN_GROUP
) -> DataFrame:
    """Per partition: records the main consumer passed, and how many reached landing.

    Records and landed messages are compared as JSON values: key order, escapes
    and ways to write a number don't matter.
    """
    scoped = passed_records(topic, positions, group_id).select("topic", "partition", "is_object", "canon")
    matched = scoped.join(landed_digests(landing).withColumn("hit", F.lit(True)), "canon", "left")
    per_partition = matched.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("passed_records"),
        F.count(F.when(F.col("is_object"), 1)).alias("valid_objects"),
        F.count(F.when(F.col("hit"), 1)).alias("landed"),
    )
    partitions = topic.select("topic", "partition").distinct()
    out = partitions.join(per_partition, ["topic", "partition"], "left")
    return out.select(
        "topic",
        "partition",
        F.coalesce("passed_records", F.lit(0)).cast("bigint").alias("passed_records"),
        F.coalesce("valid_objects", F.lit(0)).cast("bigint").alias("valid_objects"),
        F.coalesce("landed", F.lit(0)).cast("bigint").alias("landed"),
        (F.coalesce("valid_objects", F.lit(0)) - F.coalesce("landed", F.lit(0))).cast("bigint").alias("missing"),
    )


# Reference SQL (DuckDB, tables as views under their names).
TAKE_NEXT_BATCH_SQL = """
WITH r AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", value, "timestamp"
  FROM topic_feed
),
p AS (
  SELECT topic, "partition", MAX(committed_offset) AS c
  FROM consumer_positions WHERE group_id = 'landing_main' GROUP BY topic, "partition"
)
SELECT r.topic, r."partition", r."offset", r.value, r."timestamp"
FROM r LEFT JOIN p ON p.topic = r.topic AND p."partition" = r."partition"
WHERE p.c IS NULL OR r."offset" >= p.c
ORDER BY r."offset", r."partition", r.topic
LIMIT 100
"""

STREAM_FROM_TOPIC_END_SQL = """
WITH r AS (SELECT DISTINCT ON (topic, "partition", "offset") *, TRY(decode(value)) AS message FROM topic_feed),
p AS (SELECT topic, "partition", committed_offset AS c FROM consumer_positions WHERE group_id = 'landing_backfill'),
e AS (
  SELECT topic, "partition", MIN("offset") AS lo, MAX("offset") AS hi, MAX("offset") FILTER (WHERE "timestamp" < TIMESTAMPTZ '2026-03-28 00:00:00+00') AS b
  FROM r GROUP BY topic, "partition"
),
s AS (
  SELECT topic, "partition", CASE WHEN c BETWEEN lo AND hi + 1 THEN c ELSE COALESCE(b + 1, lo) END AS start_offset
  FROM e LEFT JOIN p USING (topic, "partition")
)
SELECT topic, "partition", "offset", start_offset, message, "timestamp"
FROM r JOIN s USING (topic, "partition")
WHERE "offset" >= start_offset AND message IS NOT NULL AND json_valid(message)
"""

UNREAD_BACKLOG_BY_PARTITION_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset" FROM topic_feed),
b AS (SELECT topic, "partition", MIN("offset") AS e, MAX("offset") AS l FROM r GROUP BY topic, "partition"),
g AS (SELECT DISTINCT group_id FROM consumer_positions),
p AS (
  SELECT group_id, topic, "partition", MAX(committed_offset) AS c
  FROM consumer_positions GROUP BY group_id, topic, "partition"
),
x AS (
  SELECT g.group_id, b.topic, b."partition", p.c, b.e, b.l,
         CASE WHEN p.c >= b.e THEN p.c ELSE b.e END AS s
  FROM g CROSS JOIN b
  LEFT JOIN p ON p.group_id = g.group_id AND p.topic = b.topic AND p."partition" = b."partition"
)
SELECT x.group_id, x.topic, x."partition", x.c AS committed_offset, x.e AS earliest_offset,
       x.l AS latest_offset, COALESCE(x.c < x.e, false) AS out_of_range, x.s AS start_offset,
       (SELECT COUNT(*) FROM r WHERE r.topic = x.topic AND r."partition" = x."partition" AND r."offset" >= x.s)
         AS unread
FROM x
"""

_KIND_SQL = """CASE WHEN {t} IS NOT NULL AND json_valid({t}) THEN
  CASE json_type({t}) WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
       WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END END"""

DECODE_MESSAGES_SQL = """
WITH r AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_feed),
d AS (SELECT topic, "partition", "offset", TRY(decode(value)) AS text FROM r)
SELECT topic, "partition", "offset", text, """ + _KIND_SQL.format(t="text") + """ AS json_kind
FROM d
"""

QUARANTINE_BAD_RECORDS_SQL = """
WITH r AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_feed),
p AS (
  SELECT topic, "partition", MAX(committed_offset) AS c
  FROM consumer_positions WHERE group_id = 'landing_main' GROUP BY topic, "partition"
),
u AS (
  SELECT r.* FROM r LEFT JOIN p ON p.topic = r.topic AND p."partition" = r."partition"
  WHERE p.c IS NULL OR r."offset" >= p.c
),
q AS (
  SELECT u.*, CASE WHEN value IS NULL THEN 'null_value'
                   WHEN octet_length(value) = 0 THEN 'empty'
                   WHEN TRY(decode(value)) IS NULL THEN 'not_utf8'
                   WHEN NOT json_valid(TRY(decode(value))) THEN 'not_json' END AS reason
  FROM u
)
SELECT topic, "partition", "offset", value, "timestamp", reason FROM q WHERE reason IS NOT NULL
"""
