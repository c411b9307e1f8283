"""Pack tokenised documents into training sequences by vector best fit.

A sequence has room for tokens, documents and attention cost (the sum of
squared lengths). Each document, longest first, goes where all three fit and
the weighted norm of what stays free is smallest.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ledgerline.llm.tables import bounded_broadcast, kept, with_text_columns
from ledgerline.llm.text import Block, GrowingIndex, hash_spans

#: Words whose ids a worker remembers before it starts anew.
REMEMBERED_WORDS = 1 << 21
#: Pieces that one task packs together.
PIECES_PER_GROUP = 8_000

#: The vocabulary's own split into words, for text in lower case.
_SPLIT = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|[0-9]|[^\sa-z0-9ß-ſ]+")
#: Characters for which lower-casing and composing is plain, so that words can be split here.
_PLAIN = re.compile(r"[\x21-\x7eß-öø-įı-ňŊ-ž]+")
_TAIL = np.array([33 <= b < 127 and not chr(b).isalnum() and chr(b) != "'" for b in range(256)])
_ENDS_WORD = np.array([chr(b).isalnum() if b < 128 else False for b in range(256)])


class WordTokens:
    """Token ids of many texts with a tokenizer that never joins across white space.

    Each distinct word is encoded once and its ids are remembered. A word's
    trailing punctuation is a word of its own, as the vocabulary splits it off.
    """

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self.full = Tokenizer.from_str(tokenizer)
        self.plain = Tokenizer(self.full.model)
        self.plain.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
        )
        vocabulary = self.full.get_vocab(with_added_tokens=False)
        self.ends = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self._forget()

    def _forget(self) -> None:
        self.index = GrowingIndex(REMEMBERED_WORDS.bit_length())
        self.begin, self.size = np.empty((2, REMEMBERED_WORDS), np.uint32)
        self.ids, self.used = np.empty(1 << 16, np.uint32), 0

    def _encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all words one after the other, the number of each word's, and the order of the words."""
        plain = np.array([bool(_PLAIN.fullmatch(w)) and "<|" not in w for w in words], bool)
        order = np.concatenate([np.flatnonzero(plain), np.flatnonzero(~plain)])
        ids, sizes = [], []
        for lo in range(0, int(plain.sum()), 2000):
            parts = [_SPLIT.findall(words[i]) for i in order[lo : min(lo + 2000, int(plain.sum()))]]
            own = np.array(self.plain.encode(" ".join([x for p in parts for x in p]), add_special_tokens=False).ids, np.uint32)
            stops = (np.flatnonzero(self.ends[own]) + 1)[np.cumsum([len(p) for p in parts]) - 1]
            ids.append(own)
            sizes.append(np.diff(stops, prepend=0))
        for i in order[plain.sum() :]:
            own = self.full.encode(words[i], add_special_tokens=False).ids
            ids.append(np.array(own, np.uint32))
            sizes.append(np.array([len(own)]))
        return np.concatenate(ids), np.concatenate(sizes), order

    def _units(self, block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Words without and then with their trailing punctuation apart; a word that can't be split stays whole."""
        start, end, bounds = block.words()
        if not len(start):
            return start, end, bounds
        data = block.data
        last, more = end.copy(), np.flatnonzero(_TAIL[data[end - 1]])
        while len(more):
            last[more] -= 1
            more = more[last[more] > start[more]]
            more = more[_TAIL[data[last[more] - 1]]]
        special = np.flatnonzero((data[:-1] == 60) & (data[1:] == 124))
        whole = np.searchsorted(special, end) > np.searchsorted(special, start)
        before = np.maximum(last - 1, 0)
        lead = data[np.maximum(last - 2, 0)]
        letter = _ENDS_WORD[data[before]] | ((last - start >= 2) & (lead == 0xC3) & (data[before] >= 0x80) & (data[before] != 0x97) & (data[before] != 0xB7))
        cut = np.where((last > start) & letter & ~whole, last, end)
        parts = 1 + (cut < end)
        first = np.cumsum(parts) - parts
        starts, ends = np.empty(parts.sum(), np.int64), np.empty(parts.sum(), np.int64)
        starts[first], ends[first] = start, cut
        tail = parts == 2
        starts[first[tail] + 1], ends[first[tail] + 1] = cut[tail], end[tail]
        return starts, ends, np.append(first, len(starts))[bounds]

    def encode(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """All token ids of the block's texts, and the number before each text."""
        block = block.lowered()
        start, end, bounds = self._units(block)
        key = hash_spans(block.data, start, end)
        at = self.index.find(key)
        if len(missing := np.flatnonzero(at < 0)):
            new, first = np.unique(key[missing], return_index=True)
            if self.index.count + len(new) > REMEMBERED_WORDS:
                self._forget()
                new, missing = np.unique(key, return_index=True)
                first = np.arange(len(new))
            first, raw, old = missing[first], block.data.tobytes(), self.index.count
            ids, size, order = self._encode([raw[a:b].decode("utf-8", "replace") for a, b in zip(start[first], end[first], strict=True)])
            while self.used + len(ids) > len(self.ids):
                self.ids = np.concatenate([self.ids, np.empty_like(self.ids)])
            self.ids[self.used : self.used + len(ids)] = ids
            self.index.add(new[order])
            self.size[old : old + len(new)] = size
            self.begin[old : old + len(new)] = self.used + np.cumsum(size) - size
            self.used += len(ids)
            at = self.index.find(key)
        begin, size = self.begin[at].astype(np.int64), self.size[at].astype(np.int64)
        into = np.concatenate([[0], np.cumsum(size)])
        return self.ids[np.repeat(begin - into[:-1], size) + np.arange(into[-1])], into[bounds]


class _Pieces:
    _own: dict = {}

    def __init__(self, shared, longest: int, end_id: int):
        self.shared, self.longest, self.end_id, self.run = shared, longest, end_id, uuid.uuid4().hex

    def __call__(self, block: Block) -> dict:
        tokens = self._own.get(self.run)
        if tokens is None:
            self._own.clear()  # a worker that serves several jobs remembers words for the last one
            tokens = self._own[self.run] = WordTokens(self.shared.value)
        ids, bounds = tokens.encode(block)
        begin = bounds + np.arange(len(bounds))
        own = np.insert(ids, bounds[1:], self.end_id).astype("<u4")
        pieces = -(-np.diff(begin) // self.longest)
        stops = np.concatenate([[0], np.cumsum(pieces)])
        cuts = np.repeat(begin[:-1], pieces) + (np.arange(stops[-1]) - np.repeat(stops[:-1], pieces)) * self.longest
        cuts = np.append(cuts, len(own)).astype(np.int32) * 4
        cut = pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(own)])
        return {"pieces": pa.ListArray.from_arrays(pa.array(stops, pa.int32()), cut)}


def token_pieces(docs: DataFrame, tokenizer_file: str, longest: int = 4096, end_id: int = 1, key: str = "doc_id") -> DataFrame:
    """Token ids of every document's pieces, as little-endian numbers of four bytes.

    A document is its ids and ``end_id``; a null text has the latter alone. Only
    one longer than ``longest`` is cut, and then only its last piece is shorter.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    rows = with_text_columns(docs, _Pieces(shared, longest, end_id), "pieces array<binary>", [key])
    start = F.col("piece") * F.lit(longest).cast("long")
    return rows.select(key, F.posexplode("pieces").alias("piece", "ids")).select(
        key, "piece", start.alias("start"), (F.octet_length("ids") / 4).cast("long").alias("length"), "ids"
    )


@dataclass(frozen=True)
class Room:
    """What a sequence holds, and how much each kind of free room counts."""

    tokens: int = 4096
    documents: int = 4096
    attention: int = 4096**2
    weights: tuple[float, float, float] = (1.0, 0.001, 0.001)


def best_fit(lengths: np.ndarray, room: Room = Room()) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of each piece."""
    size = np.array([room.tokens, room.documents, room.attention], float)
    scale = np.sqrt(np.array(room.weights)) / size
    free = np.empty((3, len(lengths)))
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    opened, live = 0, np.empty(0, np.int64)
    order = np.argsort(-lengths, kind="stable")
    smallest = lengths.min(initial=room.tokens)
    for i in order:
        need = np.array([lengths[i], 1, float(lengths[i]) ** 2])
        rest = free[:, live] - need[:, None]
        norm = np.where((rest >= 0).all(axis=0), ((rest * scale[:, None]) ** 2).sum(axis=0), np.inf)
        best = int(norm.argmin()) if len(live) else -1
        if best < 0 or norm[best] == np.inf:
            free[:, opened] = size
            live, best, opened = np.append(live, opened), len(live), opened + 1
        chosen = live[best]
        sequence[i], offset[i] = chosen, room.tokens - free[0, chosen]
        free[:, chosen] -= need
        if free[0, chosen] < smallest or free[1, chosen] < 1:
            live = np.delete(live, best)
    return sequence, offset


def pack(pieces: DataFrame, room: Room = Room()) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length``.

    Groups of about ``PIECES_PER_GROUP`` pieces, dealt out evenly, are packed
    each in one task, by length alone; each leaves one or two sequences partly free.
    """
    pieces = kept(pieces.withColumn("__piece__", F.monotonically_increasing_id()), "pieces")
    count = pieces.count()
    groups = max(1, -(-count // PIECES_PER_GROUP))

    def place(group: pd.DataFrame) -> pd.DataFrame:
        number = int(group["__group__"].iloc[0])
        sequence, offset = best_fit(group["length"].to_numpy(), room)
        return pd.DataFrame({"__piece__": group["__piece__"], "sequence_id": (number << 32) + sequence, "offset": offset})

    dealt = pieces.select("__piece__", "length", (F.monotonically_increasing_id() % groups).alias("__group__"))
    places = kept(dealt.groupBy("__group__").applyInPandas(place, "__piece__ long, sequence_id long, offset long"), "places")
    return pieces.join(bounded_broadcast(places, count), "__piece__").drop("__piece__")


def sequences(packed: DataFrame, key: str = "doc_id") -> DataFrame:
    """The training sequences: ``ids`` of each, and the ``pieces`` that they come from, in order."""
    source = F.sort_array(F.collect_list(F.struct("offset", "length", key, "piece")))
    return packed.groupBy("sequence_id").agg(F.expr("listagg(ids) within group (order by offset)").alias("ids"), source.alias("pieces"))
