"""Words of whole Arrow text columns as 64-bit hashes, without a Python object per word.

A word is a maximal run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return, with ASCII capitals lower-cased. Its hash is
a polynomial over its bytes modulo 2**64, so one running sum over a text yields
the hash of every word in it; equal words have equal hashes in every task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 17
_MULTIPLIER = 0x9E3779B97F4A7C15


def _folding() -> bytes:
    """Capitals to lower case, separators to 0, and NUL to a byte that UTF-8 never holds."""
    table = bytearray(range(256))
    table[65:91] = table[97:123]
    table[0] = 255
    for separator in (32, 9, 10, 11, 12, 13):
        table[separator] = 0
    return bytes(table)


FOLDING = _folding()


@dataclass
class Words:
    """The words of a text column, in order: hashes, byte spans and each text's range of words."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    data: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owner(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The folded UTF-8 bytes of a text column and the offsets of each text; a null text is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(offsets):
        offsets = np.zeros(1, np.int64)
    body = column.buffers()[2]
    data = body[int(offsets[0]) : int(offsets[-1])].to_pybytes() if body is not None else b""
    return np.frombuffer(data.translate(FOLDING), np.uint8), offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of every word; a word never runs from one text into the next."""
    inside = data != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    finishes = inside.copy()
    finishes[:-1] &= ~inside[1:]
    edge = offsets[offsets < len(data)]
    begins[edge] = inside[edge]
    edge = offsets[offsets > 0] - 1
    finishes[edge] = inside[edge]
    return np.flatnonzero(begins), np.flatnonzero(finishes) + 1


def _text_ends(column: pa.Array) -> np.ndarray:
    """Running total of the bytes of a text column, or of all texts in a column of lists of structs."""
    if pa.types.is_list(column.type):
        texts = [part for part in column.flatten().flatten() if pa.types.is_string(part.type)]
        ends = np.append(0, sum(_text_ends(part) for part in texts))
        return ends[np.cumsum(column.value_lengths().to_numpy(zero_copy_only=False))]
    return np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False), dtype=np.int64)


def small_batches(batches: Iterable[pa.RecordBatch], column: int | str, size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in slices whose texts have about ``size`` bytes, a longer text being a slice of its own.

    What a task works out from a text can take many times the text's memory, so
    this bounds a task's memory however many rows come at once.
    """
    for batch in batches:
        ends, low = _text_ends(batch.column(column)), 0
        while low < batch.num_rows:
            done = ends[low - 1] if low else 0
            high = max(low + 1, int(np.searchsorted(ends, done + size, "right")))
            yield batch.slice(low, high - low)
            low = high


def count_words(column: pa.Array) -> np.ndarray:
    """Number of words of each text."""
    data, offsets = text_bytes(column)
    starts, _ = word_spans(data, offsets)
    return np.diff(np.searchsorted(starts, offsets))


def hash_words(column: pa.Array) -> Words:
    data, offsets = text_bytes(column)
    starts, ends = word_spans(data, offsets)
    hashes = np.empty(len(starts), np.uint64)
    powers = inverse = np.ones(1, np.uint64)
    low = 0
    while low < len(starts):
        base = starts[low]
        high = max(low + 1, int(np.searchsorted(ends, base + CHUNK_BYTES, "right")))
        size = int(ends[high - 1] - base)
        if size > len(powers):
            powers = _powers(_MULTIPLIER, max(size, CHUNK_BYTES))
            inverse = _powers(pow(_MULTIPLIER, -1, 2**64), max(size, CHUNK_BYTES))
        terms = np.multiply(data[base : base + size], powers[:size])
        total = np.cumsum(terms)
        s, e = starts[low:high] - base, ends[low:high] - base
        hashes[low:high] = (total[e - 1] - total[s] + terms[s]) * inverse[s]
        low = high
    return Words(mix(hashes), starts, ends, np.searchsorted(starts, offsets), data)


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (a one-to-one mapping)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))
