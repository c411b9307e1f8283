"""Language identification by unigrams over every segmentation.

Each language has a probability for each piece of a fixed public vocabulary. A
word's probability is the sum over all ways to cut it into pieces, which a
forward pass over its bytes gives without listing them. Piece probabilities
are learnt by expectation maximisation, with the same sums run from both ends.
"""

from __future__ import annotations

import base64
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ledgerline.llm.tables import kept, with_text_columns
from ledgerline.llm.text import LETTER_WORD, Block, HashIndex, SpanHasher, blocks, hash_spans, hash_words, sums

UNKNOWN = "und"
#: Longest vocabulary piece used, in bytes.
LONGEST_PIECE = 8
#: Longer words are cut after every so many bytes, which keeps sums within a double's range.
LONGEST_WORD = 32
_WORDS_AT_ONCE = 1 << 14


def load_pieces(path: str) -> list[bytes]:
    """Letter pieces of a vocabulary file with a base64 token and a rank per line, in lower case.

    Every single letter byte is a piece too, so each word has a segmentation.
    """
    pieces = {bytes([b]) for b in range(256) if LETTER_WORD[b] and not 65 <= b <= 90}
    with open(path, "rb") as lines:
        for line in lines:
            if parts := line.split():
                piece = base64.b64decode(parts[0]).strip(b" ").lower()
                if 1 <= len(piece) <= LONGEST_PIECE and LETTER_WORD[list(piece)].all():
                    pieces.add(piece)
    return sorted(pieces)


def _letter_words(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of letters, cut to ``LONGEST_WORD`` bytes, and the number before each text."""
    start, end, bounds = block.words(LETTER_WORD)
    parts = (end - start + LONGEST_WORD - 1) // LONGEST_WORD
    if parts.max(initial=1) > 1:
        before = np.concatenate([[0], np.cumsum(parts)])
        step = np.arange(before[-1]) - np.repeat(before[:-1], parts)
        start, end = np.repeat(start, parts) + step * LONGEST_WORD, np.repeat(end, parts)
        end, bounds = np.minimum(end, start + LONGEST_WORD), before[bounds]
    return start, end, bounds


class Lattice:
    """All vocabulary pieces inside some words: places ``at``, lengths, words and pieces."""

    def __init__(self, data: np.ndarray, start: np.ndarray, end: np.ndarray, index: HashIndex):
        size = end - start
        order = np.argsort(-size, kind="stable")
        into = np.cumsum(size) - size
        packed = data[np.repeat(start - into, size) + np.arange(size.sum())]
        hasher, into, length = SpanHasher(packed), into[order], size[order]
        self.size, self.edges = size, []
        for at in range(int(size.max(initial=0))):
            for piece in range(1, LONGEST_PIECE + 1):
                active = np.searchsorted(-length, -(at + piece), "right")
                if not active:
                    break
                found = index.find(hasher(into[:active] + at, into[:active] + at + piece))
                hit = np.flatnonzero(found >= 0)
                self.edges.append((at, piece, order[hit], found[hit]))

    def forward(self, p: np.ndarray) -> np.ndarray:
        """For each place, word and language: the probability of all that comes before."""
        alpha = np.zeros((int(self.size.max(initial=0)) + 1, len(self.size), p.shape[1]))
        alpha[0] = 1
        for at, piece, word, found in self.edges:
            alpha[at + piece, word] += alpha[at, word] * p[found]
        return alpha

    def likelihood(self, p: np.ndarray) -> np.ndarray:
        return self.forward(p)[self.size, np.arange(len(self.size))]

    def expected(self, p: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """Expected uses of each piece, given how often each word occurs in each language."""
        alpha, rows = self.forward(p), np.arange(len(self.size))
        beta, used = np.zeros_like(alpha), np.zeros_like(p)
        beta[self.size, rows] = weight / alpha[self.size, rows]
        for at, piece, word, found in reversed(self.edges):
            after = beta[at + piece, word] * p[found]
            beta[at, word] += after
            through = alpha[at, word] * after
            for k in range(p.shape[1]):
                used[:, k] += np.bincount(found, through[:, k], len(p))
        return used


@dataclass
class LanguageModel:
    """Languages, sorted piece hashes and a probability per piece and language."""

    languages: list[str]
    keys: np.ndarray
    probability: np.ndarray

    def word_scores(self, data: np.ndarray, start: np.ndarray, end: np.ndarray, index: HashIndex) -> np.ndarray:
        out = np.empty((len(start), self.probability.shape[1]))
        for lo in range(0, len(start), _WORDS_AT_ONCE):
            part = slice(lo, lo + _WORDS_AT_ONCE)
            out[part] = np.log(Lattice(data, start[part], end[part], index).likelihood(self.probability))
        return out


class _Expect:
    """Expected piece uses in all texts of a partition, whose languages are known."""

    def __init__(self, shared, language_of: dict[str, int]):
        self.shared, self.language_of = shared, language_of

    def __call__(self, batches):
        model, total = self.shared.value, 0
        index = HashIndex(model.keys)
        for batch in batches:
            spoken = np.array([self.language_of[x] for x in batch.column(0).to_pylist()], np.int64)
            for block in blocks(batch.column(1)):
                block = block.lowered()
                start, end, bounds = _letter_words(block)
                if not len(start):
                    continue
                _, first, word = np.unique(hash_spans(block.data, start, end), return_index=True, return_inverse=True)
                language = np.repeat(spoken[block.first : block.first + len(block)], np.diff(bounds))
                n = len(model.languages)
                weight = np.bincount(word * n + language, minlength=len(first) * n).reshape(-1, n).astype(float)
                for lo in range(0, len(first), _WORDS_AT_ONCE):
                    part = first[lo : lo + _WORDS_AT_ONCE]
                    lattice = Lattice(block.data, start[part], end[part], index)
                    total = total + lattice.expected(model.probability, weight[lo : lo + _WORDS_AT_ONCE])
        if not np.isscalar(total):
            piece, language = np.nonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(piece, pa.int64()), pa.array(language, pa.int64()), pa.array(total[piece, language])], ["piece", "language", "used"])


def fit_languages(docs: DataFrame, vocabulary: str, rows_per_language: int = 3000, rounds: int = 3) -> LanguageModel:
    """Learn piece probabilities from the columns ``text`` and ``lang``.

    About ``rows_per_language`` texts of each language are used, all if it has
    fewer. Rows without a language are left out. With no rows at all, the model
    has no language and calls everything ``und``.
    """
    spark = docs.sparkSession
    docs = docs.where(F.col("lang").isNotNull()).select("doc_id", "text", "lang")
    counts = {r["lang"]: r["count"] for r in docs.groupBy("lang").count().collect()}
    languages, keys = sorted(counts), hash_words(load_pieces(vocabulary))
    keys = np.unique(keys)
    model = LanguageModel(languages, keys, np.full((len(keys), max(1, len(languages))), 1 / len(keys)))
    if not languages:
        return model
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, rows_per_language / counts[lang]))])
    chosen = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20)
    sample = kept(docs.where(chosen).select("lang", "text"), "language-sample")
    for _ in range(rounds):
        shared = spark.sparkContext.broadcast(model)
        expect = _Expect(shared, {lang: i for i, lang in enumerate(languages)})
        used = np.full_like(model.probability, 0.01)  # a piece never seen keeps a small chance
        rows = sample.mapInArrow(expect, "piece long, language long, used double").groupBy("piece", "language").agg(F.sum("used")).toPandas()
        used[rows["piece"], rows["language"]] += rows.iloc[:, 2]
        model = LanguageModel(languages, keys, used / used.sum(axis=0))
        shared.unpersist()
    return model


class _Identify:
    def __init__(self, shared):
        self.shared, self.index = shared, None

    def __getstate__(self):
        return {"shared": self.shared, "index": None}

    def __call__(self, block: Block) -> dict:
        model: LanguageModel = self.shared.value
        self.index = self.index or HashIndex(model.keys)
        block = block.lowered()
        start, end, bounds = _letter_words(block)
        _, first, word = np.unique(hash_spans(block.data, start, end), return_index=True, return_inverse=True)
        log = sums(model.word_scores(block.data, start[first], end[first], self.index)[word], bounds)
        chance = np.exp(log - log.max(axis=1, keepdims=True))
        chance /= chance.sum(axis=1, keepdims=True)
        best = chance.argmax(axis=1)
        known = (np.diff(bounds) > 0) & bool(model.languages)
        names = np.array([*model.languages, UNKNOWN], object)
        return {"lang_pred": names[np.where(known, best, -1)], "score": np.where(known, chance.max(axis=1), 0.0)}


def identify_languages(docs: DataFrame, model: LanguageModel, carry: list[str]) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the language's share of the text's probability.

    Whole texts are scored. A null text or one without letters, such as one of
    digits and signs only, gets ``und`` and 0. Equally likely languages: the
    first in alphabetical order.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    lettered = docs.withColumn("__lettered__", F.when(F.col("text").rlike(r"\p{L}"), F.col("text")))
    return with_text_columns(lettered, _Identify(shared), "lang_pred string, score double", carry, "__lettered__")
