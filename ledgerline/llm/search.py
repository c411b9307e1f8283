"""Ranked lexical search: the documents that match each of many queries best.

Each task searches its own documents, one query term after the other, rarest
first. A document gets an accumulator when a term first finds it. Once the terms
that are left can't lift a new document to the k-th best partial score, no more
accumulators are made, and the ones that exist are updated to their exact scores.
The best of all tasks are then merged.

Scores are integers: a term's weight falls with the documents that have it, and
its part grows with its occurrences, less so in long documents.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StructField, StructType

from ledgerline.llm.tables import kept, with_text_columns
from ledgerline.llm.text import ALNUM_WORD, Block, HashIndex, blocks, hash_spans, hash_words

#: Bytes of query text that are searched for at once; more queries are searched in several passes.
QUERY_BYTES = 8 << 20


@dataclass
class Queries:
    """Some queries: their keys, and their terms as numbers into ``index`` with how often each is asked for."""

    keys: list
    terms: list[list[tuple[int, int]]]
    index: HashIndex


def _terms(texts: list[str | None]) -> list[Counter]:
    """The terms of each text with their occurrences."""
    out = []
    for block in blocks(pa.array(texts, pa.string())):
        block = block.lowered()
        start, end, bounds = block.words(ALNUM_WORD)
        words = [block.data[a:b].tobytes() for a, b in zip(start, end, strict=True)]
        out += [Counter(words[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    return out


def _numbered(keys: list, texts: list[str | None]) -> Queries:
    counted = _terms(texts)
    vocabulary = sorted(set().union(*counted))
    hashed = hash_words(vocabulary)
    order = np.argsort(hashed)
    number = {vocabulary[i]: k for k, i in enumerate(order)}
    return Queries(keys, [[(number[w], q) for w, q in c.items()] for c in counted], HashIndex(hashed[order]))


def _query_blocks(queries: DataFrame, key: str, text: str) -> Iterator[Queries]:
    """The distinct queries in blocks of bounded size."""
    keys, texts, size = [], [], 0
    for row in queries.select(F.col(f"`{key}`"), F.col(f"`{text}`")).distinct().toLocalIterator():
        if keys and size + len(row[1] or "") > QUERY_BYTES // 4:  # a character has four bytes at most
            yield _numbered(keys, texts)
            keys, texts, size = [], [], 0
        keys.append(row[0])
        texts.append(row[1])
        size += len(row[1] or "")
    if keys:
        yield _numbered(keys, texts)


def _postings(block: Block, index: HashIndex) -> dict:
    """Terms in each text, and which query terms it has how often."""
    block = block.lowered()
    start, end, bounds = block.words(ALNUM_WORD)
    term = index.find(hash_spans(block.data, start, end)).astype(np.int64)
    doc = np.repeat(np.arange(len(block)), np.diff(bounds))
    terms = max(1, len(index.keys))
    pair, count = np.unique((doc * terms + term)[term >= 0], return_counts=True)
    offsets = pa.array(np.searchsorted(pair // terms, np.arange(len(block) + 1)), pa.int32())
    return {
        "size": np.diff(bounds),
        "terms": pa.ListArray.from_arrays(offsets, pa.array((pair % terms).astype(np.int32))),
        "counts": pa.ListArray.from_arrays(offsets, pa.array(count.astype(np.int32))),
    }


def best_of(query: list[tuple[int, int]], first: np.ndarray, docs: np.ndarray, parts: np.ndarray, n: int, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Numbers and scores of the ``k`` best of ``n`` documents, best first, ties by number; none below ``least``.

    ``query`` has terms with their weights, largest first. A term's documents and
    parts are at ``first[term]`` up to ``first[term + 1]``.
    """
    bounds = [weight * int(parts[first[t] : first[t + 1]].max(initial=0)) for t, weight in query]
    left, reached, score, open_ = sum(bounds), 0, np.zeros(n, np.int64), True
    for (t, weight), bound in zip(query, bounds, strict=True):
        if not bound:
            continue
        # Partial scores are at most ``reached``, so before that the k-th needn't be looked for.
        if open_ and left < max(reached, least):
            kth = int(np.partition(score, n - k)[n - k]) if n >= k else 0
            open_ = left >= max(kth, least)
        found, part = docs[first[t] : first[t + 1]], parts[first[t] : first[t + 1]]
        if not open_:
            held = score[found] > 0
            found, part = found[held], part[held]
        score[found] += weight * part
        left, reached = left - bound, reached + bound
    hit = np.flatnonzero(score >= max(1, least))
    if len(hit) > k:
        kth = np.partition(score[hit], len(hit) - k)[len(hit) - k]
        hit = hit[score[hit] >= kth]
    hit = hit[np.argsort(-score[hit], kind="stable")][:k]
    return hit, score[hit]


def _search(batches: Iterable[pa.RecordBatch], asked: Queries, weights: np.ndarray, documents: int, length: int, k: int, schema: StructType) -> Iterator[pa.RecordBatch]:
    target = to_arrow_schema(schema)
    keys = pa.array(asked.keys, target.field(0).type)
    weighted = [sorted(((t, q * int(weights[t])) for t, q in terms), key=lambda x: -weights[x[0]]) for terms in asked.terms]
    least = [0] * len(weighted)  # the k-th best score of this task so far
    for batch in batches:
        batch = batch.take(pc.sort_indices(batch.column(0)))  # ties go to the smallest key
        n, size = len(batch), batch.column(1).to_numpy()
        lists, counts = batch.column(2), batch.column(3).flatten().to_numpy().astype(np.int64)
        term = lists.flatten().to_numpy()
        doc = np.repeat(np.arange(n), np.diff(lists.offsets.to_numpy()))
        long = 25 + 75 * size * documents // length
        order = np.argsort(term, kind="stable")
        first = np.searchsorted(term[order], np.arange(len(weights) + 1))
        doc, counts = doc[order], counts[order]
        parts = 1_000_000_000 * counts // (1000 * counts + 8 * long[doc])
        for i, query in enumerate(weighted):
            hit, score = best_of(query, first, doc, parts, n, k, least[i])
            if len(hit):
                if len(hit) == k:
                    least[i] = max(least[i], int(score[-1]))
                columns = [keys.take(pa.array(np.full(len(hit), i))), batch.column(0).take(pa.array(hit)), pa.array(score)]
                yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns, target, strict=True)], schema=target)


def _matches(docs: DataFrame, asked: Queries, k: int, key: str, text: str, schema: StructType) -> DataFrame:
    """The best documents of every task for each of these queries: query, document, score."""
    source = docs.select(F.col(f"`{key}`").alias("document"), F.col(f"`{text}`").alias("text"))
    postings = kept(with_text_columns(source, partial(_postings, index=asked.index), "size long, terms array<int>, counts array<int>", ["document"]), "postings")
    documents, length = postings.where("size > 0").agg(F.count("*"), F.sum("size")).first()
    having = np.zeros(len(asked.index.keys), np.int64)
    for term, count in postings.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        having[term] = count
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(n) + 1))) for n in having], np.int64)
    # A document without any of the terms can't be found.
    some = postings.where(F.size("terms") > 0)
    return some.mapInArrow(partial(_search, asked=asked, weights=weights, documents=documents, length=length, k=k, schema=schema), schema)


def search(
    docs: DataFrame, queries: DataFrame, k: int = 10, key: str = "doc_id", query_key: str = "item_id", text: str = "text", query_text: str = "text"
) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each query: query key, ``rank`` from 1, document key, ``score``.

    Terms are runs of ASCII letters, digits and non-ASCII characters, A-Z in
    lower case; null and empty texts have none. Equal scores are ranked by
    document key, nulls last. A query that is repeated word for word under its key counts once,
    a term that a query repeats counts each time. Without documents or queries
    there are no rows.
    """
    schema = StructType([
        StructField("query", queries.schema[query_key].dataType), StructField("document", docs.schema[key].dataType), StructField("score", LongType())
    ])
    found = [_matches(docs, block, k, key, text, schema) for block in _query_blocks(queries, query_key, query_text)]
    every = reduce(DataFrame.unionByName, found) if found else docs.sparkSession.createDataFrame([], schema)
    best = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("document"))
    ranked = every.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select(F.col("query").alias(query_key), "rank", F.col("document").alias(key), "score")
