"""Words of whole text columns as 64-bit hashes, computed on the UTF-8 bytes with numpy.

A word is a run of bytes other than space and the control characters tab to carriage return;
letters A to Z count as lower case. A batch of texts is hashed in blocks of a fixed size, so memory
stays bounded however long a single text is.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_BLOCK = 1 << 19
SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_MASK = (1 << 64) - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def _lower_case_table() -> np.ndarray:
    table = mix(np.arange(1, 257, dtype=np.uint64))
    table[ord("A") : ord("Z") + 1] = table[ord("a") : ord("z") + 1]
    return table


_LETTERS = _lower_case_table()
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2**64, for at least n positions."""
    size = max(_BLOCK * 2, 1 << (n - 1).bit_length())
    if size not in _powers:
        steps = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            step = np.full(size, base & _MASK, dtype=np.uint64)
            step[0] = 1
            steps.append(np.multiply.accumulate(step))
        _powers.clear()
        _powers[size] = tuple(steps)
    return _powers[size]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row and the n + 1 offsets between them; null counts as empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def in_slices(batches: Iterator[pa.RecordBatch], *columns: str) -> Iterator[pa.RecordBatch]:
    """The batches in pieces whose texts in ``columns`` hold about SLICE_BYTES together, to keep the arrays
    made from them small. A longer text is a piece of its own."""
    for batch in filter(len, batches):
        sizes = sum(np.diff(text_bytes(batch.column(c))[1]) for c in columns)
        piece = (np.cumsum(sizes) - 1) // SLICE_BYTES
        starts = np.flatnonzero(np.diff(piece, prepend=-2))
        for begin, end in zip(starts.tolist(), [*starts[1:].tolist(), batch.num_rows], strict=True):
            yield batch.slice(begin, end - begin)


class Words(NamedTuple):
    """All words of a text column in order."""

    hashes: np.ndarray
    bounds: np.ndarray  # the number of the first word of each text, and of all words
    data: np.ndarray  # the texts' bytes in a row
    begins: np.ndarray  # where each word lies in them
    ends: np.ndarray


def find_words(texts: pa.Array) -> Words:
    """The words of each text with their hashes."""
    data, offsets = text_bytes(texts)
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(none.astype(np.uint64), np.zeros(len(offsets), np.int64), data, none, none)
    inside = ~_IS_SPACE[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    first = offsets[:-1][offsets[:-1] < offsets[1:]]
    starts[first] = inside[first]  # words of adjacent texts do not join
    begins = np.flatnonzero(starts)
    ends_before = inside[:-1] & (~inside[1:] | starts[1:])
    ends = np.flatnonzero(np.append(ends_before, inside[-1])) + 1
    hashes = np.empty(len(begins), np.uint64)
    at = 0
    while at < len(begins):
        low = begins[at]
        to = max(at + 1, int(np.searchsorted(ends, low + _BLOCK, side="right")))
        high = ends[to - 1]
        power, inverse = _power_tables(int(high - low))
        total = np.zeros(high - low + 1, np.uint64)
        np.cumsum(_LETTERS[data[low:high]] * power[: high - low], out=total[1:])
        b, e = begins[at:to] - low, ends[at:to] - low
        hashes[at:to] = mix((total[e] - total[b]) * inverse[b] + (e - b).astype(np.uint64))
        at = to
    return Words(hashes, np.searchsorted(begins, offsets), data, begins, ends)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its ``size``-word shingles.

    A text with fewer words has its whole word sequence as the one shingle; one without words none.
    """
    words, bounds, *_ = find_words(texts)
    factor = mix(np.arange(1001, 1001 + size, dtype=np.uint64)) | np.uint64(1)
    full = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for i in range(size if len(full) else 0):
        full += words[i : i + len(full)] * factor[i]
    full = mix(full)
    for low, high in zip(bounds[:-1], bounds[1:], strict=True):
        n = int(high - low)
        if n >= size:
            yield np.unique(full[low : high - size + 1])
        elif n:
            short = (words[low:high] * factor[:n]).sum(dtype=np.uint64) + np.uint64(n)
            yield mix(np.array([short], np.uint64))
        else:
            yield full[:0]
