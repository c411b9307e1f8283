"""Words of many texts at once, as NumPy arrays over Arrow string buffers.

Operators that need counts, hashes or n-grams of every word run inside
``mapInArrow``. They work on blocks of a few megabytes of text: one pass over
the bytes finds every word, one running sum hashes them all. No Python object
is made per word, and memory depends on the block, not on the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Bytes of text that one block holds at most, unless a single text is longer.
BLOCK_BYTES = 4 << 20
#: Bytes that are hashed at once; each Python worker keeps 32 bytes of powers for each of them.
_HASH_SPAN = 1 << 17

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
#: Words are runs of anything but the six ASCII white-space characters.
ANY_WORD = ~_SPACE
#: Words are runs of ASCII letters, digits and all non-ASCII characters.
ALNUM_WORD = np.array([chr(b).isalnum() if b < 128 else True for b in range(256)])
#: Words are runs of ASCII letters and non-ASCII characters.
LETTER_WORD = np.array([chr(b).isalpha() if b < 128 else True for b in range(256)])

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE_VALUE = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n of the hash base and of its inverse, modulo 2**64."""
    up, down = np.full(n + 1, _BASE), np.full(n + 1, _BASE_INVERSE)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class SpanHasher:
    """Hashes of any byte spans that lie within ``_HASH_SPAN`` bytes of data."""

    def __init__(self, data: np.ndarray):
        size = 1 << max(len(data), _HASH_SPAN, 1).bit_length()
        self.up, self.down = _powers(size)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUE[data] * self.up[: len(data)], dtype=np.uint64, out=self.sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.down[start])


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hash of each ``data[start:end]``; spans are sorted and don't overlap."""
    out, lo = np.empty(len(start), np.uint64), 0
    while lo < len(start):
        first = start[lo]
        hi = max(lo + 1, int(np.searchsorted(end, first + _HASH_SPAN, "right")))
        hasher = SpanHasher(data[first : end[hi - 1]])
        out[lo:hi] = hasher(start[lo:hi] - first, end[lo:hi] - first)
        lo = hi
    return out


def hash_words(words: list[bytes]) -> np.ndarray:
    """The hash that :func:`hash_spans` gives to each of these words."""
    size = np.array([len(w) for w in words], np.int64)
    end = np.cumsum(size)
    return hash_spans(np.frombuffer(b"".join(words), np.uint8), end - size, end)


class Block:
    """Some consecutive texts: bytes ``data`` and their ``offsets``; a null text is empty."""

    def __init__(self, first: int, data: np.ndarray, offsets: np.ndarray):
        self.first, self.data, self.offsets = first, data, offsets

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def lowered(self) -> Block:
        """The same texts with A-Z in lower case."""
        return Block(self.first, _LOWER[self.data], self.offsets)

    def words(self, kind: np.ndarray = ANY_WORD) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of every word, and for each text the number of words before it."""
        inside = kind[self.data]
        before, after = np.zeros(len(inside), bool), np.zeros(len(inside), bool)
        before[1:], after[:-1] = inside[:-1], inside[1:]
        bounds = self.offsets[(self.offsets > 0) & (self.offsets < len(inside))]
        before[bounds], after[bounds - 1] = False, False
        start, end = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
        return start, end, np.searchsorted(start, self.offsets)

    def text(self, i: int) -> bytes:
        return self.data[self.offsets[i] : self.offsets[i + 1]].tobytes()


def blocks(texts: pa.Array | pa.ChunkedArray, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a column of texts into blocks of at most ``limit`` bytes, whole texts each."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return
    _, where, raw = texts.buffers()
    offsets = np.frombuffer(where, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(raw, np.uint8) if raw else np.empty(0, np.uint8)
    lo = 0
    while lo < len(texts):
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + limit, "right")) - 1)
        yield Block(lo, data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo])
        lo = hi


class HashIndex:
    """Positions of 64-bit keys in a fixed sorted table, found for whole arrays at once."""

    def __init__(self, keys: np.ndarray):
        self.keys = np.asarray(keys, np.uint64)  # sorted, distinct
        bits = max(1, int(4 * len(self.keys)).bit_length())
        self.shift = np.uint64(64 - bits)
        bucket = (self.keys >> self.shift).astype(np.int64)
        self.first = np.searchsorted(bucket, np.arange((1 << bits) + 1)).astype(np.int32)
        self.deepest = int(np.diff(self.first).max(initial=0))

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """The position of each wanted key, or -1."""
        out = np.full(len(wanted), -1, np.int32)
        if not len(self.keys):
            return out
        at = self.first[(wanted >> self.shift).astype(np.int64)]
        for step in range(self.deepest):
            probe = np.minimum(at + step, len(self.keys) - 1)
            out = np.where(self.keys[probe] == wanted, probe, out)
        return out


class GrowingIndex:
    """Numbers 64-bit keys in the order they are added; hashes them into ``2**bits`` slots."""

    def __init__(self, bits: int):
        self.slots, self.keys, self.count = np.full(1 << bits, -1, np.int32), np.empty(1 << bits, np.uint64), 0
        self.shift = np.uint64(64 - bits)

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """The number of each wanted key, or -1."""
        slot = (wanted >> self.shift).astype(np.int64)
        out = self.slots[slot]
        open_ = np.flatnonzero((out >= 0) & (self.keys[out] != wanted))
        while len(open_):
            slot[open_] = (slot[open_] + 1) & (len(self.slots) - 1)
            got = self.slots[slot[open_]]
            out[open_] = got
            open_ = open_[(got >= 0) & (self.keys[got] != wanted[open_])]
        return out

    def add(self, new: np.ndarray) -> None:
        """Add distinct keys that aren't there yet."""
        number = np.arange(self.count, self.count + len(new), dtype=np.int32)
        self.keys[number] = new
        self.count += len(new)
        slot = (new >> self.shift).astype(np.int64)
        while len(number):
            free = self.slots[slot] < 0
            self.slots[slot[free]] = number[free]
            lost = self.slots[slot] != number
            number, slot = number[lost], (slot[lost] + 1) & (len(self.slots) - 1)


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values[bounds[i]:bounds[i + 1]]`` for each i; 0 where that is empty."""
    total = np.zeros((len(values) + 1, *values.shape[1:]), np.result_type(values.dtype, np.int64) if values.dtype.kind in "bi" else np.float64)
    np.cumsum(values, axis=0, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]
