"""Toxicity by a factorisation machine over hashed terms.

A text's terms are its distinct words, and the beginnings of longer words, as
64-bit hashes. Each term has a weight and a small vector; the products of the
vectors add what two terms mean together, such as an insult beside a group.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ledgerline.llm.tables import kept, with_text_columns
from ledgerline.llm.text import LETTER_WORD, Block, HashIndex, hash_spans, mix, sums

#: Longer words also count by their first so many bytes.
STEM_BYTES = 7
TOXIC_FROM = 0.7
#: Likelihood ratio with the label from which on a term counts.
LEAST_ASSOCIATION = 15.0


def _terms(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Distinct term hashes text by text, and the number before each text."""
    block = block.lowered()
    start, end, bounds = block.words(LETTER_WORD)
    word = hash_spans(block.data, start, end)
    stem = mix(hash_spans(block.data, start, np.minimum(end, start + STEM_BYTES)) + (end - start > STEM_BYTES))
    found = [np.unique(np.concatenate([word[a:b], stem[a:b]])) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    return np.concatenate([np.empty(0, np.uint64), *found]), np.cumsum([0, *map(len, found)])


@dataclass
class ToxicityModel:
    """Sorted term hashes with their weights and vectors."""

    keys: np.ndarray
    bias: float
    weight: np.ndarray
    vector: np.ndarray

    def logits(self, term: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Score of each text, given the positions of its terms in ``keys``."""
        v = self.vector[term]
        pairs = sums(v, bounds) ** 2 - sums(v * v, bounds)
        return self.bias + sums(self.weight[term], bounds) + pairs.sum(axis=1) / 2


def _association(toxic: np.ndarray, clean: np.ndarray, n_toxic: int, n_clean: int) -> np.ndarray:
    """Likelihood ratio of each term for occurring unevenly in the two classes."""
    both, total = toxic + clean, n_toxic + n_clean
    out = np.zeros(len(toxic))
    for seen, n in ((toxic, n_toxic), (clean, n_clean)):
        for have, share in ((seen, both / total), (n - seen, 1 - both / total)):
            out += 2 * have * np.log(np.maximum(have, 1e-9) / np.maximum(n * share, 1e-9))
    return out


def train(terms: list[np.ndarray], toxic: np.ndarray, factors: int = 4, steps: int = 300, least: float = LEAST_ASSOCIATION, decay: float = 2e-4) -> ToxicityModel:
    """Fit on texts given as arrays of term hashes.

    Terms count that occur in three texts and whose association with the label
    is at least ``least``. Without both labels, every text scores their rate.
    """
    n, positive = len(terms), int(toxic.sum())
    empty = ToxicityModel(np.empty(0, np.uint64), float(np.log((positive + 0.5) / (n - positive + 0.5))), np.empty(0), np.empty((0, factors)))
    if not 0 < positive < n:
        return empty
    row = np.repeat(np.arange(n), [len(t) for t in terms])
    keys, term = np.unique(np.concatenate(terms), return_inverse=True)
    seen = np.bincount(term, toxic[row], len(keys))
    clean = np.bincount(term, minlength=len(keys)) - seen
    good = (seen + clean >= 3) & (_association(seen, clean, positive, n - positive) >= least)
    use = good[term]
    keys, row, term = keys[good], row[use], (np.cumsum(good) - 1)[term[use]]
    if not len(keys):
        return empty
    bounds = np.searchsorted(row, np.arange(n + 1))
    by_term = np.argsort(term, kind="stable")
    term_bounds = np.searchsorted(term[by_term], np.arange(len(keys) + 1))
    rng = np.random.default_rng(7)
    values = [np.array([empty.bias]), np.zeros(len(keys)), rng.normal(0, 0.05, (len(keys), factors))]
    first, second = [np.zeros_like(x) for x in values], [np.zeros_like(x) for x in values]
    for step in range(1, steps + 1):
        model = ToxicityModel(keys, values[0][0], values[1], values[2])
        error = 1 / (1 + np.exp(-np.clip(model.logits(term, bounds), -30, 30))) - toxic
        v = values[2][term]
        pull = error[row][:, None] * (sums(v, bounds)[row] - v)
        slopes = [np.array([error.sum()]), sums(error[row][by_term], term_bounds), sums(pull[by_term], term_bounds)]
        for i, slope in enumerate(slopes):
            slope = slope / n + (decay * values[i] if i else 0)
            first[i] = 0.9 * first[i] + 0.1 * slope
            second[i] = 0.999 * second[i] + 0.001 * slope**2
            values[i] = values[i] - 0.05 * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
    return ToxicityModel(keys, float(values[0][0]), values[1], values[2])


class _Terms:
    """The terms of each text, packed; only chosen ones if there is a choice."""

    def __init__(self, chosen: np.ndarray | None = None):
        self.chosen = chosen

    def __call__(self, block: Block) -> dict:
        found, bounds = _terms(block)
        if self.chosen is not None:
            known = np.isin(found, self.chosen)
            found, bounds = found[known], np.concatenate([[0], np.cumsum(known)])[bounds]
        return {"terms": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(found.view(np.int64)))}


def _telling(sample: DataFrame, n_toxic: int, n_clean: int, least: float) -> np.ndarray:
    """Terms of three texts or more whose association with the label is at least ``least``."""
    terms = with_text_columns(sample, _Terms(), "terms array<long>", ["toxic"]).select("toxic", F.explode("terms").alias("term"))
    seen = terms.groupBy("term").agg(F.sum("toxic").cast("double").alias("a"), F.count("*").cast("double").alias("n")).where("n >= 3")
    ratio, total = F.lit(0.0), n_toxic + n_clean
    for have, size in ((F.col("a"), n_toxic), (F.col("n") - F.col("a"), n_clean)):
        for count, share in ((have, F.col("n") / total), (size - have, 1 - F.col("n") / total)):
            ratio += F.when((count > 0) & (share > 0), 2 * count * F.log(count / (size * share))).otherwise(0.0)
    return np.array([r["term"] for r in seen.where(ratio >= least).select("term").collect()], np.int64).view(np.uint64)


def fit_toxicity(docs: DataFrame, labels: DataFrame, toxic_rows: int = 3000, clean_rows: int = 6000) -> ToxicityModel:
    """Learn from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic 0 or 1).

    About ``toxic_rows`` and ``clean_rows`` labelled texts are used, all if
    there are fewer, and the bias is corrected for their shares. A document
    with several labels is toxic if one of them says so; null labels don't
    count, nor do those of other documents.
    """
    labels = labels.where("doc_id is not null and toxic is not null").join(docs.select("doc_id"), "doc_id", "left_semi")
    labels = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    count = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    share = {k: min(1.0, n / max(1, count.get(k, 0))) for k, n in ((1, toxic_rows), (0, clean_rows))}
    kept_share = F.when(F.col("toxic") == 1, share[1]).otherwise(share[0])
    chosen = labels.where(F.pmod(F.xxhash64("doc_id", F.lit("toxic")), F.lit(1 << 20)) < kept_share * (1 << 20))
    # Bounded by the two parameters above.
    sample = kept(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic"), "toxicity-sample")
    size = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if not size:
        return train([], np.zeros(0))
    telling = _telling(sample, size.get(1, 0), size.get(0, 0), LEAST_ASSOCIATION)
    rows = with_text_columns(sample, _Terms(telling), "terms array<long>", ["toxic"]).collect()
    model = train([np.array(r["terms"], np.int64).view(np.uint64) for r in rows], np.array([float(r["toxic"]) for r in rows]))
    model.bias += float(np.log(share[0] / share[1]))
    return model


class _Score:
    def __init__(self, shared):
        self.shared, self.index = shared, None

    def __getstate__(self):
        return {"shared": self.shared, "index": None}

    def __call__(self, block: Block) -> dict:
        model: ToxicityModel = self.shared.value
        self.index = self.index or HashIndex(model.keys)
        found, bounds = _terms(block)
        term = self.index.find(found)
        known = np.concatenate([[0], np.cumsum(term >= 0)])
        score = 1 / (1 + np.exp(-np.clip(model.logits(term[term >= 0], known[bounds]), -30, 30)))
        return {"score": score, "predicted": (score >= TOXIC_FROM).astype(np.int32)}


def score_toxicity(docs: DataFrame, model: ToxicityModel, carry: list[str]) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from 0.7 on) for every whole text.

    A null or empty text has no terms and scores the bias alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return with_text_columns(docs, _Score(shared), "score double, predicted int", carry)
