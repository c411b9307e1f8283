"""Group the spellings of a corpus's words: each word with the words one edit away.

A single insertion, deletion or replacement leaves the characters before and
after it as they are. So words are filed under what surrounds each quarter of
their positions, and only words of one file can be one edit apart. Within a
file, padded matrices of code points are compared block by block: two words are
one edit apart exactly if their common prefix and common suffix together reach
the longer word's length minus one.

A file with many words is filed again under each half of its positions, down to
single ones if need be. So no file holds more words than the square of the letters
that there are.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from ledgerline.llm.tables import bounded_broadcast, kept

#: Letters of a word: A to Z in both cases, and the code points U+00C0 to U+00FF.
LETTERS = "A-Za-zÀ-ÿ"
#: Parts into which a word's positions are first cut, and words from which a file is cut again.
PARTS, CROWDED_FROM = 4, 256
#: Cells of code points that are compared at once.
_CELLS = 1 << 23


def lower_ascii(text: Column) -> Column:
    """The text with A-Z, and no other letter, in lower case."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))


def letter_runs(docs: DataFrame, carry: Iterable[str] = (), least: int = 7, text: str = "text") -> DataFrame:
    """One row for each run of ``least`` letters or more in every whole text, in order, as ``word``.

    A-Z become lower-case. Null and empty texts have none. A carried column
    named ``word`` is left out.
    """
    runs = F.explode(F.regexp_extract_all(F.col(f"`{text}`"), F.lit(f"[{LETTERS}]{{{least},}}"), F.lit(0))).alias("word")
    found = docs.select(*(F.col(f"`{c}`") for c in carry if c.lower() != "word"), runs)
    return found.withColumn("word", lower_ascii(F.col("word")))


def _file(word: Column, short: Column, first: Column, stop: Column) -> Column:
    """What surrounds the positions from ``first`` up to ``stop`` of a word, for words of ``short`` letters and one more."""
    after = F.greatest(short - stop, F.lit(0))
    return F.xxhash64(short, first, F.substring(word, F.lit(1), first), F.lit("|"), F.when(after > 0, F.right(word, after)).otherwise(""))


def _filed(words: DataFrame) -> DataFrame:
    """Every word under each part of its positions, once as the shorter and once as the longer of two words."""
    size = F.char_length("word")
    each = words.select("word", "n", F.explode(F.array(size, size - 1)).alias("short")).where("short > 0")
    bound = lambda i: F.floor((F.col("short") + 1) * i / PARTS).cast("int")
    parts = F.explode(F.array(*(F.struct(bound(i).alias("first"), bound(i + 1).alias("stop")) for i in range(PARTS))))
    each = each.select("word", "n", "short", parts.alias("p")).select("word", "n", "short", "p.*").where("first < stop")
    return each.withColumn("file", _file(F.col("word"), F.col("short"), F.col("first"), F.col("stop")))


def _halved(filed: DataFrame) -> DataFrame:
    """The same words under each half of their file's positions."""
    middle = F.floor((F.col("first") + F.col("stop")) / 2).cast("int")
    halves = F.explode(F.array(F.struct("first", middle.alias("stop")), F.struct(middle.alias("first"), "stop"))).alias("p")
    half = filed.select("word", "n", "short", halves).select("word", "n", "short", "p.*")
    return half.withColumn("file", _file(F.col("word"), F.col("short"), F.col("first"), F.col("stop")))


def _near(words: list[str], files: np.ndarray, short: int, first: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each word, how many words of its file are one edit away, and the first of them (or -1).

    ``files`` is a matrix of places in ``words``, one row a file, -1 where it
    has no more words. The words have ``short`` letters or one more.
    """
    width = short + 1
    prefix = np.array([*words, ""], f"<U{width}").view(np.uint32).reshape(-1, width)
    long = prefix[:, -1] > 0
    suffix = prefix.copy()
    suffix[~long] = np.roll(prefix[~long], 1, axis=1)
    count, best = np.zeros(files.shape, np.int64), np.full(files.shape, -1, np.int64)
    files_at_once = max(1, _CELLS // (files.shape[1] ** 2 * width))
    rows_at_once = max(1, min(files.shape[1], _CELLS // (files.shape[1] * width)))
    for lo in range(0, len(files), files_at_once):
        part = files[lo : lo + files_at_once]
        for top in range(0, files.shape[1], rows_at_once):
            one = part[:, top : top + rows_at_once]
            a, b = one[:, :, None], part[:, None, :]
            before = (prefix[a] != prefix[b]).argmax(-1)
            after = (suffix[a] != suffix[b])[..., ::-1].argmax(-1)
            longer = short + (long[a] | long[b])
            # A pair of longer words belongs to another file, and so does one whose edit lies at other positions.
            here = (before >= first[lo : lo + files_at_once, None, None]) & (before < stop[lo : lo + files_at_once, None, None])
            near = (before + after >= longer - 1) & here & ~(long[a] & long[b]) & (a != b) & (a >= 0) & (b >= 0)
            count[lo : lo + len(part), top : top + one.shape[1]] = near.sum(-1)
            found = np.take_along_axis(np.broadcast_to(b, near.shape), near.argmax(-1)[..., None], -1)[..., 0]
            best[lo : lo + len(part), top : top + one.shape[1]] = np.where(near.any(-1), found, -1)
    return count, best


def _compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        short, first, stop = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
        members = batch.column(3)
        size = np.diff(members.offsets.to_numpy())
        start = members.offsets.to_numpy()[:-1] - members.offsets[0].as_py()
        flat = members.flatten()
        words, n = flat.field(1), flat.field(0).to_numpy()
        # Files of about the same size and the same length of words are compared together.
        alike = short.astype(np.int64) * 64 + np.ceil(np.log2(size)).astype(np.int64)
        for kind in np.unique(alike):
            rows = np.flatnonzero(alike == kind)
            wide = np.arange(size[rows].max())
            places = np.where(wide < size[rows, None], start[rows, None] + wide, -1)
            used = places[places >= 0]
            local = np.full(places.shape, -1)
            local[places >= 0] = np.arange(len(used))
            count, best = _near(words.take(pa.array(used)).to_pylist(), local, int(short[rows[0]]), first[rows], stop[rows])
            hit = count > 0
            if hit.any():
                form = used[best[hit]]
                yield pa.RecordBatch.from_arrays(
                    [words.take(pa.array(places[hit])), pa.array(count[hit]), pa.array(n[form]), words.take(pa.array(form))],
                    ["word", "n_near", "less", "near"],
                )


def near_words(words: DataFrame) -> DataFrame:
    """``n_near`` and ``near`` (less = -n, word) of each distinct word that has words one edit away.

    ``near`` is the most frequent of them, of equally frequent ones the first by
    code points.
    """
    filed, every = _filed(words), None
    while True:
        crowded = filed.where("stop - first > 1").groupBy("file").count().where(F.col("count") > CROWDED_FROM)
        crowded = kept(crowded.select("file"), "crowded")
        files = crowded.count()
        fine = filed if not files else filed.join(bounded_broadcast(crowded, files), "file", "left_anti")
        every = fine if every is None else every.unionByName(fine)
        if not files:
            break
        filed = kept(_halved(filed.join(bounded_broadcast(crowded, files), "file", "left_semi")), "filed")
    members = F.sort_array(F.collect_list(F.struct((-F.col("n")).alias("less"), "word"))).alias("members")
    files = every.groupBy("file", "short", "first", "stop").agg(members).where(F.size("members") > 1).select("short", "first", "stop", "members")
    found = files.mapInArrow(_compare, "word string, n_near long, less long, near string")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct("less", "near")).alias("near"))


def _roots(forms: DataFrame, most: int, ratio: int) -> DataFrame:
    """``word`` and ``root``, where following the forms of (word, form) ends.

    A form is ``ratio`` times as frequent as its word, so the longest way has few
    steps; each join doubles the steps taken.
    """
    roots = forms.select("word", F.col("form").alias("root"))
    longest = 1 + int(math.log(max(most, 1), ratio))
    for _ in range(math.ceil(math.log2(longest + 1))):
        after = roots.select(F.col("word").alias("root"), F.col("root").alias("after"))
        roots = kept(roots.join(after, "root", "left").select("word", F.coalesce("after", "root").alias("root")), "roots")
    return roots


def spelling_variants(words: DataFrame, least: int = 7, seen: int = 2, ratio: int = 10) -> DataFrame:
    """The usual spelling of every word of a corpus: ``word, form, root, n, n_near, form_n``.

    ``words`` has one row for each occurrence, in the column ``word``. Words of
    at least ``least`` code points and ``seen`` occurrences (``n``) count. A
    word's ``form`` is the most frequent word one edit away, if it is ``ratio``
    times as frequent, else null; ``root`` is where the forms lead, the word
    itself if it has none. Null words are ignored; no words give no rows.
    """
    counted = words.where(F.char_length("word") >= least).groupBy("word").agg(F.count("*").alias("n"))
    counted = kept(counted.where(F.col("n") >= seen), "words")
    found = counted.join(near_words(counted), "word", "left")
    usual = -F.col("near.less") >= ratio * F.col("n")
    found = kept(
        found.select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("near.near")).alias("form"), F.when(usual, -F.col("near.less")).alias("form_n")
        ),
        "forms",
    )
    most = counted.agg(F.max("n")).first()[0] or 1
    roots = _roots(found.where("form is not null"), most, ratio)
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
