"""Mix sources to target weights with hash thresholds, without sorting documents.

Every document has a place on a line, a hash of its id. A source gives whole
copies of all its documents, and one more of those before a threshold. The
threshold comes from histograms of size over the line: sum by source and
bucket, find the bucket where the budget runs out, and split that one again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from ledgerline.llm.tables import bounded_broadcast, kept

WORD = r"[^\x20\x09-\x0D]+"
#: A source's documents are used at most so many times.
MOST_COPIES = 3
_LINE_BITS, _SPLIT_BITS = 60, 10


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def place(key: str) -> Column:
    """Where a document stands on the line of 2**60 places."""
    return F.shiftrightunsigned(F.xxhash64(F.col(key), F.lit("mix")), 64 - _LINE_BITS)


def source_key(source: str) -> Column:
    """A text that equals itself for a null source too."""
    return F.coalesce(F.concat(F.lit("="), F.col(source)), F.lit(""))


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0)) -> DataFrame:
    """``target`` of each source, given a row with ``source`` and ``source_size`` for each.

    Weights repeat over the sources in code point order, null last. Targets add
    up to all sizes; one over ``MOST_COPIES`` times its source's size stops
    there, and the others share the excess by weight.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    shares = F.element_at(F.array(*map(F.lit, weights)), (rank % len(weights) + 1).cast("int"))
    table = kept(sizes.withColumn("weight", shares).withColumn("most", F.col("source_size") * float(MOST_COPIES)), "mix-sources")
    level, full = 0.0, None
    while True:
        capped = F.col("weight") * level >= F.col("most")
        row = table.agg(
            F.sum("source_size").alias("all"),
            F.sum(F.when(capped, F.col("most"))).alias("capped"),
            F.sum(F.when(~capped, F.col("weight"))).alias("open"),
            F.count(F.when(capped, 1)).alias("n"),
        ).first()
        if row["n"] == full or not row["open"]:
            break
        full, level = row["n"], (row["all"] - (row["capped"] or 0.0)) / row["open"]
    return table.withColumn("target", F.least(F.col("weight") * level, "most")).drop("weight", "most")


def source_cuts(placed: DataFrame, targets: DataFrame) -> DataFrame:
    """``copies`` and ``cut`` of each source: documents before the cut get one copy more.

    ``placed`` has ``key``, ``place`` and ``size`` of each document. Only the
    bucket where a source's budget runs out is split again, until it holds one
    document. Documents that share a place are taken or left together.
    """
    size = F.col("source_size")
    state = targets.select(
        source_key("source").alias("key"),
        F.when(size > 0, F.floor(F.col("target") / size)).otherwise(0).cast("long").alias("copies"),
        F.when(size > 0, F.col("target") - F.floor(F.col("target") / size) * size).otherwise(0.0).alias("left"),
        F.lit(0).cast("long").alias("low"),
        F.lit(0.0).alias("inside"),
    )
    bits = _LINE_BITS
    while bits > 0:
        bits -= _SPLIT_BITS
        state = kept(state, "mix-cuts")
        inside = placed.join(bounded_broadcast(state), "key").where(
            (F.col("place") >= F.col("low")) & (F.col("place") - F.col("low") < F.lit(1 << (bits + _SPLIT_BITS)))
        )
        buckets = inside.groupBy("key", F.shiftright(F.col("place") - F.col("low"), bits).alias("bucket")).agg(
            F.sum("size").alias("size"), F.count("*").alias("n")
        )
        up_to = Window.partitionBy("key").orderBy("bucket")
        buckets = buckets.withColumn("upto", F.sum("size").over(up_to)).join(state.select("key", "left"), "key")
        edge = buckets.where("upto > left").groupBy("key").agg(F.min(F.struct("bucket", "upto", "size", "n")).alias("edge"))
        state = kept(
            state.drop("inside").join(edge, "key", "left").select(
                "key",
                "copies",
                F.when(F.col("edge").isNull(), F.col("left")).otherwise(F.col("left") - F.col("edge.upto") + F.col("edge.size")).alias("left"),
                (F.col("low") + F.coalesce(F.col("edge.bucket"), F.lit(0)) * F.lit(1 << bits)).alias("low"),
                F.coalesce(F.col("edge.size").cast("double"), F.lit(0.0)).alias("inside"),
                F.coalesce(F.col("edge.n"), F.lit(0)).alias("n"),
            ),
            "mix-cuts",
        )
        if (state.agg(F.max("n")).first()[0] or 0) <= 1:
            break
        state = state.drop("n")
    nearer = F.col("left") * 2 > F.col("inside")
    return state.select("key", "copies", F.when(nearer, F.col("low") + F.lit(1 << bits)).otherwise(F.col("low")).alias("cut"))


def mix_sources(docs: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text") -> tuple[DataFrame, DataFrame]:
    """Sizes and copies of every document, and the cuts that decide them.

    The first table has the key, ``size``, ``source_size``, ``target`` and
    ``copies``. A null text has size 0, a null source is a source. The second
    table lets :func:`take` apply the same mix to the documents themselves.
    """
    sized = kept(docs.select(F.col(key), F.col(source).alias("source"), word_count(F.col(text)).alias("size")), "mix-sizes")
    sized = sized.withColumn("key", source_key("source")).withColumn("place", place(key))
    targets = kept(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size"))), "mix-targets")
    cuts = kept(source_cuts(sized.select("key", "place", "size"), targets), "mix-cuts")
    by_source = cuts.join(targets.withColumn("key", source_key("source")).drop("source"), "key")
    mixed = sized.join(bounded_broadcast(by_source), "key")
    return mixed.select(key, "size", "source_size", "target", _copies().alias("copies")), cuts


def _copies() -> Column:
    return F.col("copies") + (F.col("place") < F.col("cut")).cast("long")


def take(docs: DataFrame, cuts: DataFrame, key: str = "doc_id", source: str = "source") -> DataFrame:
    """The documents of the mix with their own columns, each as often as its copies say."""
    own = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("own")
    placed = docs.select(own, source_key(source).alias("key"), place(key).alias("place"))
    taken = placed.join(bounded_broadcast(cuts), "key").withColumn("times", _copies())
    return taken.where("times > 0").select("own", F.explode(F.sequence(F.lit(1), F.col("times")))).select("own.*")
