"""Exact Jaccard join of documents on word n-grams, with adaptive prefixes.

Two sets that overlap enough share a member among the first few of both, in
any fixed order. If the first few hold members that many documents have, a
document looks further: for each costly member in its prefix the prefix grows
by one, and a partner must share one member more. So much sharing always
includes a member that few have, and pairs are looked up by those alone. A
document that finds costly members only, as in a large group of near copies,
orders its whole set by how many have each member and looks at the rarest.

Documents with the same set are one class. Classes that meet are first linked
to the most typical of them, then compared in small random parts; the last
step compares only what isn't yet connected, so the work follows the
documents, not their pairs.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from ledgerline.llm.tables import bounded_broadcast, in_small_batches, kept, with_text_columns
from ledgerline.llm.text import Block, blocks, hash_spans, mix
from ledgerline.operators.components import components

#: A member is costly if more classes than this have it in their windows.
COSTLY_FROM = 16
#: Very frequent members are found in one of so many classes, and are those that so many of these have.
LOOKED_AT, OFTEN_FROM = 16, 4
#: Members beyond the plain prefix that a document may look at, besides a quarter of as many as the prefix has.
FURTHER = 16
#: Times that classes are compared with typical ones only, before all the rest is.
LINKING_ROUNDS = 2
#: Classes that share a member are next compared in random parts of about this many.
TOGETHER = 128
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)


def shingle_sets(block: Block, words: int) -> list[np.ndarray]:
    """Sorted hashes of each text's distinct n-grams; of all its words together if fewer."""
    block = block.lowered()
    start, end, bounds = block.words()
    word = hash_spans(block.data, start, end)
    n = max(0, len(word) - words + 1)
    grams = np.zeros(n, np.uint64)
    for i in range(words):
        grams = mix(grams + word[i : i + n]) * _FACTORS[i % 4]
    grams, out = mix(grams), []
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        if b - a >= words:
            out.append(np.unique(grams[a : b - words + 1]))
        else:
            short = np.full(min(1, b - a), b - a, np.uint64)
            for w in word[a:b]:
                short = mix(short * _FACTORS[1] + w)
            out.append(short)
    return out


def least_overlap(n: np.ndarray | int, percent: int):
    """Members that a set of ``n`` must share with any set it links to."""
    return -(-n * percent // 100)


def further(prefix: np.ndarray) -> np.ndarray:
    """Members that a set may look at beyond its plain prefix; long sets meet more costly ones."""
    return prefix // 4 + FURTHER


def _windows(block: Block, words: int, percent: int) -> dict:
    sets = shingle_sets(block, words)
    size = np.array([len(s) for s in sets], np.int64)
    node = np.array([np.bitwise_xor.reduce(mix(s + np.uint64(len(s)))) if len(s) else 0 for s in sets], np.uint64)
    prefix = size - least_overlap(size, percent) + 1
    look = np.minimum(size, prefix + further(prefix))
    bounds = np.concatenate([[0], np.cumsum(np.where(size > 0, look, 0))])
    first = np.concatenate([np.empty(0, np.uint64), *[s[:k] for s, k in zip(sets, look, strict=True) if len(s)]])
    return {
        "node": mix(node).view(np.int64),
        "n": size,
        "window": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(first.view(np.int64))),
    }


def _compare(batches, words: int, percent: int):
    for batch in batches:
        for block in blocks(batch.column(2)):
            rows = range(block.first, block.first + len(block))
            left = shingle_sets(block, words)
            right = [s for other in blocks(batch.column(3).slice(rows.start, len(rows))) for s in shingle_sets(other, words)]
            linked = np.empty(len(left), bool)
            for i, (x, y) in enumerate(zip(left, right, strict=True)):
                both = len(np.intersect1d(x, y, assume_unique=True))
                linked[i] = 100 * both >= percent * (len(x) + len(y) - both)
            same = [batch.column(i).slice(rows.start, len(rows)).filter(pa.array(linked)) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays(same, ["a", "b"])


def _verified(pairs: DataFrame, classes: DataFrame, source: DataFrame, words: int, percent: int) -> DataFrame:
    """Of the pairs of nodes, those whose texts link.

    A window holds the first members of a set, so a pair that links must share
    most of the two windows. Only the texts of such pairs are compared.
    """
    # Half of each member's bits tell two sets apart; one that is lost because two members look alike is allowed for.
    short = F.transform("window", lambda m: m.bitwiseAND(F.lit(0x7FFFFFFF)).cast("int"))
    side = lambda x: classes.select(F.col("node").alias(x), F.col("n").alias(f"n_{x}"), short.alias(f"w_{x}"))
    pairs = bounded_broadcast(kept(pairs, "pairs"))
    # Only the windows of nodes in pairs are moved.
    both = side("a").join(pairs, "a").join(side("b").join(pairs, "b", "left_semi"), "b")
    overlap = F.ceil((F.col("n_a") + F.col("n_b")) * percent / (100 + percent))
    beyond = F.greatest(F.col("n_a") - F.size("w_a"), F.col("n_b") - F.size("w_b"))
    likely = kept(both.where(F.size(F.array_intersect("w_a", "w_b")) + 1 >= overlap - beyond).select("a", "b"), "likely")
    texts = _texts_of(source, classes, likely.select(F.explode(F.array("a", "b")).alias("node")).distinct())
    named = lambda x: texts.select(F.col("node").alias(x), F.col("text").alias(f"text_{x}"))
    both = named("a").join(bounded_broadcast(likely), "a").join(named("b"), "b").select("a", "b", "text_a", "text_b")
    return kept(in_small_batches(both).mapInArrow(partial(_compare, words=words, percent=percent), "a long, b long"), "links")


def _shared_members(classes: DataFrame) -> DataFrame:
    """Members that two classes or more have in their windows, with the number of those classes.

    Each member of a window moves once, with the short number of its class. Those
    that very many classes have stay where they are, and their number is estimated.
    """
    member = classes.select("node", "number", F.posexplode("window").alias("at", "member"))
    seen = member.where(F.pmod("node", F.lit(LOOKED_AT)) == 0).groupBy("member").agg((F.count("*") * LOOKED_AT).alias("classes"))
    often = bounded_broadcast(kept(seen.where(F.col("classes") >= OFTEN_FROM * LOOKED_AT), "often"))
    others = member.drop("node").join(often, "member", "left_anti").withColumn("classes", F.count("*").over(Window.partitionBy("member")))
    # Dealt out as plain rows, which are smaller than lists of one or two.
    return others.where("classes > 1").unionByName(member.drop("node").join(often, "member")).repartition("number")


def _whole(block: Block, words: int) -> dict:
    sets = shingle_sets(block, words)
    bounds = pa.array(np.cumsum([0, *map(len, sets)]), pa.int32())
    return {"members": pa.ListArray.from_arrays(bounds, pa.array(np.concatenate([np.empty(0, np.uint64), *sets]).view(np.int64)))}


def _rarest(source: DataFrame, classes: DataFrame, dense: DataFrame, words: int, prefix: Column) -> DataFrame:
    """The plain prefixes of some classes, in the order of how many of them have a member."""
    sets = with_text_columns(_texts_of(source, classes, dense), partial(_whole, words=words), "members array<long>", ["node"])
    sets = kept(sets.select("node", F.explode("members").alias("member")), "dense")
    counts = sets.groupBy("member").agg(F.count("*").alias("have"))
    ranked = sets.join(counts, "member").groupBy("node").agg(F.sort_array(F.collect_list(F.struct("have", "member"))).alias("all"))
    first = ranked.withColumn("n", F.size("all").cast("long")).select("node", "n", F.posexplode(F.slice("all", F.lit(1), prefix)).alias("at", "m"))
    return first.where("m.have > 1").select(F.xxhash64("m.member", F.lit("dense")).alias("member"), "node", "n", "at")


def _reach(costly: Column, prefix: Column, most: Column) -> Column:
    """Shared members to ask for: one more than the costly ones in a prefix that long; null if no number up to ``most`` will do."""
    enough = lambda k: (F.size(costly) < k) | (F.try_element_at(costly, k) >= prefix + k - 1)
    return F.try_element_at(F.filter(F.sequence(F.lit(1), most), enough), F.lit(1))


def similar_documents(docs: DataFrame, percent: int = 90, words: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``n_shingles`` and ``component_id`` of every row.

    Two documents link if the sets of their lower-cased word n-grams have a
    Jaccard similarity of ``percent`` or more. ``component_id`` is the smallest
    key that links reach, the row's own included. Null and wordless texts have
    an empty set and link with nothing, other rows of the same kind included.
    Rows with a null key count as links but never give their key.
    """
    source = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).withColumn("text_key", F.xxhash64("text"))
    # Hashed twice: once for what each row needs to the end, once for the windows of distinct sets.
    hashed = with_text_columns(source, partial(_windows, words=words, percent=percent), "node long, n long, window array<long>", ["key", "text_key"])
    rows = kept(hashed.drop("window", "text_key"), "shingles")
    classes = kept(
        hashed.where("n > 0").groupBy("node").agg(
            F.max("n").alias("n"), F.min("text_key").alias("text_key"), F.min("key").alias("least"), F.first("window").alias("window")
        ).withColumn("number", F.monotonically_increasing_id()),
        "classes",
    )
    overlap = lambda n: F.ceil(n * percent / 100).cast("int")
    plain = lambda n: (n - overlap(n) + 1).cast("int")
    beyond = lambda prefix: F.floor(prefix / 4).cast("int") + FURTHER  # as in further()
    prefix = plain(F.col("n"))
    # No more than every linked set shares, nor than the window of the smallest of them is sure to hold.
    most = F.least(overlap(F.col("n")), beyond(plain(overlap(F.col("n")))) + 1)

    found = _shared_members(classes).groupBy("number").agg(F.sort_array(F.collect_list(F.struct("at", "classes", "member"))).alias("shared"))
    found = found.join(classes.select("number", "node", "n", F.size("window").alias("looked")), "number")
    costly = F.transform(F.filter("shared", lambda m: m["classes"] > COSTLY_FROM), lambda m: m["at"])
    total = F.aggregate("shared", F.lit(0).cast("long"), lambda sum_, m: sum_ + m["classes"])
    found = found.select("node", "n", "shared", (total / F.col("looked")).alias("typical"), costly.alias("costly"), prefix.alias("prefix"), most.alias("most"))
    found = found.withColumn("asked", _reach(F.col("costly"), F.col("prefix"), F.col("most")))
    reach = F.col("prefix") + F.coalesce(F.col("asked"), beyond(F.col("prefix")) + 1) - 1
    cheap = F.filter("shared", lambda m: (m["classes"] <= COSTLY_FROM) & (m["at"] < reach))
    found = kept(found.select("node", "n", "typical", "asked", F.transform(cheap, lambda m: m["member"]).alias("cheap")), "asked")
    met = found.select(F.explode("cheap").alias("member"), "node", "n", F.lit(0).alias("at"), "typical")
    # A class that found no such number is met by its like at the rarest members of its whole set.
    dense = found.where("asked is null").select("node", "typical")
    met = kept(met.unionByName(_rarest(source, classes, dense.select("node"), words, prefix).join(dense, "node").select(*met.columns)), "met")

    # The first member that a linked pair shares leaves enough members after it in both.
    fits = lambda n, at, m, be: F.ceil((n + m) * percent / (100 + percent)) <= F.least(n - at, m - be)
    ordered = lambda x, y: (F.least(x, y).alias("a"), F.greatest(x, y).alias("b"))
    typical = F.max(F.struct(F.col("typical").alias("first"), "node", "n", "at", F.col("node").alias("component"))).alias("end")
    meetings = kept(met.groupBy("member").agg(typical, F.count("*").alias("have")).where("have > 1"), "meetings")
    apart, links, tried = met.withColumn("component", F.col("node")), None, None
    for k in range(LINKING_ROUNDS + 1):
        if k < LINKING_ROUNDS:
            # Compare each class with the most typical one that it meets, later with any one; then leave out what is connected.
            first = F.struct(F.xxhash64("node", F.lit(k)).alias("first"), "node", "n", "at", "component")
            ends = meetings.select("member", "end") if k == 0 else apart.groupBy("member").agg(F.max(first).alias("end"))
            star = apart.join(ends, "member").where("component <> end.component")
        else:
            # Compare all classes of a random part; a member that few have makes one part.
            parts = apart.withColumn("part", F.pmod(F.xxhash64("node", F.lit(k)), F.ceil(F.col("have") / TOGETHER)))
            ends = parts.select("member", "part", F.struct("node", "n", "at", "component").alias("end"))
            star = parts.join(ends, ["member", "part"]).where("component < end.component")
        star = star.where(fits(F.col("n"), F.col("at"), F.col("end.n"), F.col("end.at"))).select(*ordered(F.col("node"), F.col("end.node"))).distinct()
        star = kept(star if tried is None else star.join(tried, ["a", "b"], "left_anti"), "pairs")
        found = _verified(star, classes, source, words, percent)
        links, tried = (found, star) if links is None else (links.unionByName(found), tried.unionByName(star))
        joined = components(links)
        if k == 0:
            # Where only two classes meet, they have been compared.
            met = kept(met.join(bounded_broadcast(kept(meetings.where("have > 2").select("member", "have"), "crowded")), "member"), "met")
        apart = met.join(joined, "node", "left").withColumn("component", F.coalesce("component", "node"))
        several = apart.groupBy("member").agg(F.min("component").alias("low"), F.max("component").alias("high"))
        apart = kept(apart.join(several.where("low <> high").select("member"), "member"), "apart")

    # Then compare all that meets in different parts and isn't connected yet.
    apart = apart.where(F.col("have") > TOGETHER)
    groups = apart.select("member", "component").distinct()
    across = groups.join(groups.withColumnRenamed("component", "other"), "member").where("component < other")
    one, two = apart, apart.select("member", F.col("component").alias("other"), F.col("node").alias("node2"), F.col("n").alias("n2"), F.col("at").alias("at2"))
    rest = across.join(one, ["member", "component"]).join(two, ["member", "other"]).where(fits(F.col("n"), F.col("at"), F.col("n2"), F.col("at2")))
    rest = rest.select(*ordered(F.col("node"), F.col("node2"))).distinct().join(tried, ["a", "b"], "left_anti")
    links = links.unionByName(_verified(rest, classes, source, words, percent))

    named = classes.select("node", "least").join(components(links), "node", "left").withColumn("component", F.coalesce("component", "node"))
    lowest = named.groupBy("component").agg(F.min("least").alias("component_id"))
    found = kept(named.join(lowest, "component").select("node", "component_id"), "classes")
    out = rows.join(found, "node", "left")
    own = F.when(F.col("n") == 0, F.col("key")).otherwise(F.col("component_id"))
    return out.select(F.col("key").alias(key), F.col("n").alias("n_shingles"), own.alias("component_id"))


def _texts_of(source: DataFrame, classes: DataFrame, nodes: DataFrame) -> DataFrame:
    """One text for each of the nodes."""
    wanted = kept(classes.join(nodes, "node").select("node", "text_key"), "wanted")
    return kept(source.join(bounded_broadcast(wanted), "text_key").groupBy("node").agg(F.max("text").alias("text")), "texts")


def one_of_each(docs: DataFrame, percent: int = 90, words: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without those that link to one that stays, all columns as they are.

    Each group of linked documents keeps one text, and of rows with that text
    the one with the smallest key. Texts without words all stay.
    """
    hashed = docs.withColumn("__text__", F.xxhash64(F.col(text)))
    texts = similar_documents(hashed.select("__text__", F.col(text).alias("text")), percent, words, "__text__", "text")
    stays = texts.where("n_shingles > 0 and __text__ = component_id").select("__text__").distinct()
    wordless = texts.where("n_shingles = 0").select("__text__").distinct()
    ids = hashed.select("__text__", F.col(key).alias("__key__"))
    rows = ids.join(stays, "__text__").groupBy("__text__", "__key__").agg(F.count("*").alias("__rows__"))
    first = rows.groupBy("__text__").agg(F.min(F.struct(F.col("__key__").isNull(), "__key__", "__rows__")).alias("f"))
    first = first.select("__text__", "f.__key__", "f.__rows__").unionByName(
        wordless.select("__text__", F.lit(None).cast(docs.schema[key].dataType).alias("__key__"), F.lit(0).cast("long").alias("__rows__"))
    )
    first = kept(first, "stays")
    found = hashed.join(bounded_broadcast(first), "__text__").where((F.col("__rows__") == 0) | F.col(key).eqNullSafe(F.col("__key__")))
    single = found.where("__rows__ < 2").select(*docs.columns)
    if first.where("__rows__ > 1").isEmpty():
        return single
    return single.unionByName(found.where("__rows__ > 1").dropDuplicates(["__text__"]).select(*docs.columns))
