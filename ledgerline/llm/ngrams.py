"""Score texts with a word trigram model kept as Elias-Fano tries.

Words are told apart by 64-bit hashes, however rare they are; the most frequent
also have short numbers, which only make the shuffle smaller. Each task gets the
trigrams of some middle words, from all documents: it builds their trie from
those to learn from and looks up all. A trie level is a monotone sequence, so a
successor's place among its context's successors takes few bits.

A task sees each trigram of its own in full, but not every count that it needs:
how often a rare word occurs, and which words follow a middle word that is split
over tasks, depend on others. Those counts are summed once and sent to the tasks
that ask for them.
"""

from __future__ import annotations

import tempfile
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from ledgerline.llm.tables import kept
from ledgerline.llm.text import Block, HashIndex, blocks, hash_spans, hash_words, mix

#: Words that have a short number in the shuffle; all others are sent as hashes.
NUMBERED_WORDS = 1 << 17
#: Tokens that one task gets, about.
TOKENS_PER_TASK = 500_000
_END = int(hash_words([b"\n"]).view(np.int64)[0])  # no word holds a line break
#: Steps of log10 probability: 1 / 4096.
_STEPS = 4096
#: Values looked up at once.
_AT_ONCE = 1 << 17
#: Place in a byte of its k-th zero bit, from the highest bit on.
_ZERO_IN_BYTE = np.argsort(np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1), axis=1, kind="stable").astype(np.int64)


def _packed(values: np.ndarray) -> bytes:
    """Whole numbers, compressed byte by byte: all lowest bytes first, all highest, often zero, last."""
    return pa.compress(np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T).tobytes(), "zstd", asbytes=True)


def _unpacked(data: bytes, kind: type, n: int) -> np.ndarray:
    size = np.dtype(kind).itemsize
    flat = np.frombuffer(pa.decompress(data, n * size, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(flat.reshape(size, n).T).view(kind)[:, 0] if n else np.empty(0, kind)


class EliasFano:
    """A monotone sequence: low bits packed, high bits as gaps in unary, in a memory-mapped file."""

    def __init__(self, values: np.ndarray, file):
        self.n = len(values)
        self.top = int(values[-1]) if self.n else -1
        self.low_bits = max(0, ((self.top + 1) // max(1, self.n)).bit_length() - 1)
        high = np.zeros(-(-(self.n + (max(self.top, 0) >> self.low_bits) + 1) // 64) * 64, np.uint8)
        high[(values >> self.low_bits) + np.arange(self.n)] = 1
        low = np.empty((self.n, self.low_bits), np.uint8)
        for bit in range(self.low_bits):
            low[:, self.low_bits - 1 - bit] = values >> bit & 1
        self.high, self.low = self._stored(np.packbits(high), file), self._stored(np.append(np.packbits(low), np.zeros(8, np.uint8)), file)
        zeros = 64 - np.bitwise_count(self.high.view(np.uint64)).astype(np.int64)
        self.zeros_before = np.cumsum(zeros) - zeros

    @staticmethod
    def _stored(packed: np.ndarray, file) -> np.ndarray:
        at = file.seek(0, 2)
        at = file.seek(-(-at // 8) * 8)
        packed.tofile(file)
        file.flush()
        return np.memmap(file, np.uint8, "r", at, packed.shape)

    def _up_to(self, high: np.ndarray) -> np.ndarray:
        """Number of values whose high bits are at most these: the ones before that zero."""
        word = np.searchsorted(self.zeros_before, high, "right") - 1
        left = high - self.zeros_before[word]
        data = self.high.reshape(-1, 8)[word]
        zeros = 8 - np.bitwise_count(data)
        before = np.cumsum(zeros, axis=1, dtype=np.uint8) - zeros
        byte = (before <= left[:, None]).sum(axis=1) - 1
        row = np.arange(len(high))
        return word * 64 + byte * 8 + _ZERO_IN_BYTE[data[row, byte], left - before[row, byte]] - high

    def _low(self, place: np.ndarray) -> np.ndarray:
        if not self.low_bits:
            return np.zeros(len(place), np.int64)
        bit = place * self.low_bits
        window = np.ascontiguousarray(self.low[(bit >> 3)[:, None] + np.arange(8)]).view(">u8")[:, 0].astype(np.uint64)
        return (window << (bit & 7).astype(np.uint64) >> np.uint64(64 - self.low_bits)).astype(np.int64)

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """The place of each wanted value, or -1."""
        pieces = [self._find(wanted[i : i + _AT_ONCE]) for i in range(0, len(wanted), _AT_ONCE)]
        return np.concatenate([np.empty(0, np.int64), *pieces])

    def _find(self, wanted: np.ndarray) -> np.ndarray:
        """A binary search among the values with the same high bits."""
        out = np.full(len(wanted), -1)
        ask = np.flatnonzero((wanted >= 0) & (wanted <= self.top))
        high, low = wanted[ask] >> self.low_bits, wanted[ask] & ((1 << self.low_bits) - 1)
        begin, end = np.where(high > 0, self._up_to(np.maximum(high - 1, 0)), 0), self._up_to(high)
        stop = end.copy()
        while len(open_ := np.flatnonzero(begin < end)):
            middle = (begin[open_] + end[open_]) // 2
            less = self._low(middle) < low[open_]
            begin[open_], end[open_] = np.where(less, middle + 1, begin[open_]), np.where(less, end[open_], middle)
        there = np.flatnonzero(begin < stop)
        there = there[self._low(begin[there]) == low[there]]
        out[ask[there]] = begin[there]
        return out


@dataclass
class Whole:
    """Counts over all tasks for contexts that are split: of some successors, and of all together."""

    context: np.ndarray
    word: np.ndarray
    count: np.ndarray
    contexts: np.ndarray
    total: np.ndarray
    distinct: np.ndarray


class Level:
    """Successors of contexts, with a quantised probability each and one for all others of a context."""

    def __init__(self, context: np.ndarray, word: np.ndarray, count: np.ndarray, lower: np.ndarray, width: int, file, whole: Whole | None = None):
        """Sorted by context and word; ``lower`` is each word's probability in the shorter context."""
        self.contexts = np.unique(context if whole is None else np.concatenate([context, whole.contexts]))
        rank = np.searchsorted(self.contexts, context)
        total, size = np.bincount(rank, count, len(self.contexts)), np.bincount(rank, minlength=len(self.contexts))
        if whole is not None:
            at = np.searchsorted(self.contexts, whole.contexts)
            total[at], size[at] = whole.total, whole.distinct
        p = (count + size[rank] * lower) / (total + size)[rank]
        self.width, self.sequence = width, EliasFano(rank * width + word, file)
        self.code = np.round(-np.log10(p) * _STEPS).astype(np.uint16)
        self.rest = np.log10(size / (total + size))

    def find(self, context: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Place and log10 probability of each successor (place -1: not seen), and the weight of shorter contexts."""
        if not len(self.contexts):
            return np.full(len(word), -1), np.zeros(len(word)), np.zeros(len(word))
        rank = np.minimum(np.searchsorted(self.contexts, context), len(self.contexts) - 1)
        known = self.contexts[rank] == context
        place = self.sequence.find(np.where(known & (word >= 0), rank * self.width + word, -1))
        code = self.code[place] if len(self.code) else np.zeros(len(place))
        return place, code / -_STEPS, np.where(known, self.rest[rank], 0.0)


def trigram_scores(
    middle: np.ndarray, first: np.ndarray, last: np.ndarray, learn: np.ndarray, unigram: np.ndarray, whole: Whole | None = None
) -> np.ndarray:
    """log10 probability of the last word of each trigram, learnt from those marked.

    Words are places in ``unigram``. ``whole`` has the counts of pairs for middle
    words of which only some trigrams are here.
    """
    width = len(unigram)
    pairs, of_pair = np.unique(middle * width + last, return_inverse=True)
    grams, back = np.unique(of_pair * width + first, return_inverse=True)
    count = np.bincount(back, learn, len(grams))
    of_pair, first = grams // width, grams % width
    middle, last = pairs[of_pair] // width, pairs[of_pair] % width
    often = np.bincount(of_pair, count, len(pairs))
    if whole is not None:
        often[np.searchsorted(pairs, whole.context * width + whole.word)] = whole.count
    seen = pairs[often > 0]
    with tempfile.TemporaryFile() as file:
        two = Level(seen // width, seen % width, often[often > 0], unigram[seen % width], width, file, whole)
        place, p2, rest2 = two.find(middle, last)
        score = np.where(place >= 0, p2, rest2 + np.log10(unigram[last]))
        # A successor is stored by its place among those of the middle word alone.
        relative = np.where(place >= 0, place - np.searchsorted(seen, middle * width), -1)
        context = middle * width + first
        learnt = np.flatnonzero(count > 0)
        learnt = learnt[np.argsort(context[learnt], kind="stable")]
        three = Level(context[learnt], relative[learnt], count[learnt], 10.0 ** score[learnt], width, file)
        place, p3, rest3 = three.find(context, relative)
        return np.where(place >= 0, p3, rest3 + score)[back]


@dataclass
class Words:
    """Counts over the texts to learn from, and the numbered words, the end mark always among them.

    Numbers follow frequency, so that most are small. ``keys`` are the sorted
    hashes, ``numbers`` those of the same words, and ``counts`` go by number.
    """

    tokens: int
    distinct: int
    keys: np.ndarray
    numbers: np.ndarray
    counts: np.ndarray

    @property
    def other(self) -> int:
        """Stands for any word without a number; the next number is the start mark."""
        return len(self.keys)

    def parts(self, per_task: int) -> np.ndarray:
        """Parts by the word before it that each middle word is split into, so that no task gets too much."""
        starts = self.counts[self.find(HashIndex(self.keys), np.array([_END]).view(np.uint64))]
        return np.concatenate([self.counts, [0], starts]) // (2 * per_task) * 4 + 1

    def find(self, index: HashIndex, hashes: np.ndarray) -> np.ndarray:
        """The number of each word; that of all others if it has none."""
        return np.append(self.numbers, self.other)[index.find(hashes)]

    def trigrams(self, index: HashIndex, block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Numbers and hashes of every trigram's middle, first and last word, and the text that each is from."""
        start, end, bounds = block.words()
        n, doc = len(start) + len(block), np.repeat(np.arange(len(block)), np.diff(bounds) + 1)
        own = np.arange(len(start)) + np.repeat(np.arange(len(block)), np.diff(bounds))
        token = np.full(n, _END, np.int64).view(np.uint64)
        token[own] = hash_spans(block.data, start, end)
        word = self.find(index, token)
        words, hashes = (np.stack([np.roll(x, 1), np.roll(x, 2), x], axis=1) for x in (word, token))
        begin = bounds[:-1] + np.arange(len(block))
        second = begin[np.diff(bounds) > 0] + 1
        for table, mark in ((words, self.other + 1), (hashes, 1)):
            table[begin, :2] = mark
            table[second, 1] = mark
        return words, hashes, doc


def _count(batches):
    for batch in batches:
        for block in blocks(batch.column(0)):
            block = block.lowered()
            start, end, _ = block.words()
            word, count = np.unique(hash_spans(block.data, start, end).view(np.int64), return_counts=True)
            word, count = np.append(word, _END), np.append(count, len(block))
            yield pa.RecordBatch.from_arrays([pa.array(word), pa.array(count)], ["word", "n"])


def count_words(texts: DataFrame) -> Words:
    """Count all words of a one-column table of texts, and number the most frequent."""
    counts = kept(texts.mapInArrow(_count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "words")
    size = F.floor(F.log2("n") * 8).cast("int")
    sizes = sorted(counts.groupBy(size.alias("size")).agg(F.count("*").alias("words"), F.sum("n").alias("n")).collect(), reverse=True)
    fits, least = 0, None
    for row in sizes:
        fits += row["words"]
        if fits > NUMBERED_WORDS:
            break
        least = row["size"]
    frequent = counts.where((size >= least) | (F.col("word") == _END)) if least is not None else counts.where(F.col("word") == _END)
    found = frequent.toPandas()
    keys = found["word"].to_numpy(np.int64).view(np.uint64)
    n = found["n"].to_numpy(np.int64)
    if not len(keys):  # nothing to learn from
        keys, n = np.array([_END]).view(np.uint64), np.zeros(1, np.int64)
    often = np.lexsort([keys, -n])
    order = np.argsort(keys[often])
    return Words(sum(r["n"] for r in sizes), sum(r["words"] for r in sizes), keys[often][order], order, n[often])


#: Sums of log10 probabilities are sent as multiples of 2**-24.
_FRACTION = 1 << 24
_SUMS = ("n", "known", "base", "better")
_DEALT = "task long, row long, keys array<long>, texts binary, counts binary, middle binary, first binary, last binary, hashes binary, sizes array<long>"


class _Tasks:
    """Finds the trigrams of each block and the task that each belongs to."""

    def __init__(self, shared, tasks: int, per_task: int):
        self.shared, self.tasks, self.per_task = shared, tasks, per_task

    def _dealt(self, batches):
        words: Words = self.shared.value
        index, parts = HashIndex(words.keys), words.parts(self.per_task)
        for batch in batches:
            for block in blocks(batch.column(3)):
                word, token, doc = words.trigrams(index, block.lowered())
                salt = mix(token[:, 1]) % parts[word[:, 0]].astype(np.uint64)
                task = (mix(token[:, 0] + mix(salt)) % np.uint64(self.tasks)).astype(np.int64)
                yield batch, block, word, token, doc, task, parts[word[:, 0]] > 1

    def counts(self, batches):
        """Counts that a task can't know alone: of words without a number (middle -1), and of pairs whose middle word is split."""
        for batch, block, word, token, doc, task, split in self._dealt(batches):
            learn = ~np.asarray(batch.column(2).slice(block.first, len(block)).to_numpy(zero_copy_only=False), bool)[doc]
            for chosen, middle in ((split, word[:, 0]), (word[:, 2] == self.shared.value.other, np.full(len(word), -1))):
                middle, last, to = middle[chosen], token[chosen, 2], task[chosen]
                _, at, back = np.unique(mix(last + mix((middle + 1 << 40 | to).astype(np.uint64))), return_index=True, return_inverse=True)
                columns = [middle[at], last[at].view(np.int64), to[at], np.bincount(back, learn[chosen], len(at)).astype(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["middle", "last", "task", "n"])

    def trigrams(self, batches):
        """One row for each block and task: the texts, how many trigrams each has, and these in packed form.

        A text is its row's distance from ``row``, then a bit each for whether its
        first trigram is here and for being held out. Its key comes with the first trigram.
        """
        for batch, block, word, token, doc, task, _ in self._dealt(batches):
            row, key, held = (batch.column(i).slice(block.first, len(block)) for i in range(3))
            row, held = row.to_numpy(), np.asarray(held.to_numpy(zero_copy_only=False), bool)
            begins = np.append(True, np.diff(doc) != 0)
            order = np.argsort(task, kind="stable")
            word, token, doc, task, begins = word[order], token[order], doc[order], task[order], begins[order]
            run = np.flatnonzero(np.append(True, (np.diff(task) != 0) | (np.diff(doc) != 0)))
            cut = np.flatnonzero(np.append(True, np.diff(task[run]) != 0))
            bounds, tokens = np.append(cut, len(run)), np.append(run[cut], len(task))
            unnumbered = word == self.shared.value.other
            ends = lambda marked: np.append(0, np.cumsum(marked))[tokens]
            text = (row[doc[run]] - row[0]) << 2 | begins[run].astype(np.int64) << 1 | held[doc[run]]
            columns = {
                "task": pa.array(task[run[cut]]),
                "row": pa.array(np.full(len(cut), row[0])),
                "keys": pa.ListArray.from_arrays(pa.array(ends(begins), pa.int32()), key.take(pa.array(doc[begins]))),
            }
            for name, values, at in (
                ("texts", text, bounds),
                ("counts", np.diff(np.append(run, len(task))), bounds),
                *((place, np.ascontiguousarray(word[:, i]).astype(np.int32), tokens) for i, place in enumerate(("middle", "first", "last"))),
                ("hashes", token[unnumbered], ends(unnumbered.sum(axis=1))),
            ):
                columns[name] = pa.array([_packed(values[a:b]) for a, b in zip(at[:-1], at[1:], strict=True)], pa.binary())
            columns["sizes"] = pa.array(np.stack([np.diff(x) for x in (bounds, tokens, ends(unnumbered.sum(axis=1)))], axis=1).tolist(), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_pydict(columns)


def _score(group: pd.DataFrame, counts: pd.DataFrame, shared, split: pd.DataFrame) -> pd.DataFrame:
    """Sums over each text's trigrams in one task: a row for each block of texts."""
    words: Words = shared.value
    if not len(group):
        return pd.DataFrame({name: [] for name in ("row", "keys", "size", "texts", *_SUMS)})
    sizes = np.stack(group["sizes"].to_list())
    flat = lambda name, kind, which: np.concatenate([_unpacked(x, kind, n) for x, n in zip(group[name], sizes[:, which], strict=True)])
    text, size, hashes = flat("texts", np.int64, 0), flat("counts", np.int64, 0), flat("hashes", np.uint64, 2)
    word = np.stack([flat(name, np.int32, 1) for name in ("middle", "first", "last")], axis=1).astype(np.int64)
    held = text & 1 > 0
    # Words without a number get one that holds in this task only.
    names, number = np.unique(hashes, return_inverse=True)
    word[word == words.other] = words.other + 2 + number

    middle, last, n = (counts[c].to_numpy(np.int64) for c in ("middle", "last", "n"))
    last, rare = last.view(np.uint64), middle < 0
    seen = np.concatenate([words.counts, np.zeros(2 + len(names), np.int64)])
    seen[words.other + 2 + np.searchsorted(names, last[rare])] = n[rare]
    unigram = (seen + 1) / (words.tokens + words.distinct + 1)
    whole = None
    if not rare.all():
        last, here = last[~rare], split[split["middle"].isin(middle)]
        found = words.find(HashIndex(words.keys), last)
        last = np.where(found < words.other, found, words.other + 2 + np.searchsorted(names, last))
        whole = Whole(middle[~rare], last, n[~rare], *(here[c].to_numpy(np.int64) for c in ("middle", "total", "distinct")))

    first, last = np.cumsum(size) - size, word[:, 2]
    add = lambda x: np.add.reduceat(x, first)
    better = trigram_scores(*word.T, np.repeat(~held, size), unigram, whole)
    exact = lambda x: np.round(add(x) * _FRACTION).astype(np.int64)
    sums = {"n": size, "known": add((seen[last] > 0).astype(np.int64)), "base": exact(np.log10(unigram[last])), "better": exact(better)}
    ends = np.cumsum(sizes[:, 0])[:-1]
    packed = {name: [_packed(part) for part in np.split(values, ends)] for name, values in sums.items()}
    return pd.DataFrame({"row": group["row"], "keys": group["keys"], "size": sizes[:, 0], "texts": group["texts"], **packed})


def _added(parts: pd.DataFrame) -> pd.DataFrame:
    """The sums of one block's texts, over all tasks."""
    flat = lambda name: np.concatenate([_unpacked(x, np.int64, n) for x, n in zip(parts[name], parts["size"], strict=True)])
    text = flat("texts")
    place, at = np.unique(text >> 2, return_inverse=True)
    # Keys come in the order of the first trigrams that they are sent with.
    keys, begins = [None] * len(place), at[text & 2 > 0]
    for i, key in zip(begins, (k for part in parts["keys"] for k in part), strict=True):
        keys[i] = None if key is None or key != key else int(key)
    held = np.zeros(len(place), bool)
    held[at] = text & 1 > 0
    totals = {}
    for name in _SUMS:
        totals[name] = np.zeros(len(place), np.int64)
        np.add.at(totals[name], at, flat(name))
    scores = {name: totals[name] / _FRACTION for name in ("base", "better")}
    return pd.DataFrame({"id": pd.array(keys, "Int64"), "held_out": held, "n": totals["n"], "known": totals["known"], **scores})


def score_texts(docs: DataFrame, held_out: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """log10 probabilities of every whole text under a model of those not held out.

    Words are lower-cased; every text ends with an end token, which is all that
    a null one has. ``base_score`` uses add-one unigrams, ``score`` the trigram
    model, which falls back on them; ``n_known`` counts tokens that the texts to
    learn from have.
    """
    spark = docs.sparkSession
    words = count_words(docs.where(~held_out).select(F.col(text).cast("string")))
    shared = spark.sparkContext.broadcast(words)
    tasks = _Tasks(shared, max(1, -(-words.tokens // TOKENS_PER_TASK)), TOKENS_PER_TASK)
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).cast("long").alias("id"), held_out.alias("held_out"), F.col(text).cast("string").alias("text"))

    asked = rows.mapInArrow(tasks.counts, "middle long, last long, task long, n long")
    asked = kept(asked.groupBy("middle", "last").agg(F.sum("n").alias("n"), F.collect_set("task").alias("tasks")), "asked")
    # Only numbered words are split, so these rows are few.
    split = asked.where("middle >= 0 and n > 0").groupBy("middle").agg(F.sum("n").alias("total"), F.count("*").alias("distinct")).toPandas()
    counts = asked.select(F.explode("tasks").alias("task"), "middle", "last", "n")

    dealt = rows.mapInArrow(tasks.trigrams, _DEALT)
    parts = dealt.groupBy("task").cogroup(counts.groupBy("task")).applyInPandas(
        lambda group, counts: _score(group, counts, shared, split),
        "row long, keys array<long>, size long, texts binary, n binary, known binary, base binary, better binary",
    )
    # A block has a few megabytes of text, so its parts are bounded too.
    scores = parts.groupBy("row").applyInPandas(_added, "id long, held_out boolean, n long, known long, base double, better double")
    return scores.select(
        F.col("id").alias(key),
        "held_out",
        F.col("n").alias("n_tokens"),
        F.col("known").alias("n_known"),
        F.lit(words.tokens).cast("long").alias("train_tokens"),
        F.col("base").alias("base_score"),
        F.col("better").alias("score"),
    )
