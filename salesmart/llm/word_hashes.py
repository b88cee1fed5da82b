"""Words of many texts as 64-bit hashes, computed on whole Arrow buffers.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and carriage
return.  Hashes depend on the word alone, so every task and every run agrees on them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 1 << 64)

_rng = np.random.default_rng(20240229)
PLAIN = _rng.integers(1, 1 << 63, 256, dtype=np.uint64)
FOLDED = PLAIN.copy()
FOLDED[ord("A") : ord("Z") + 1] = PLAIN[ord("a") : ord("z") + 1]
IS_WORD = np.ones(256, dtype=bool)
IS_WORD[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False

_powers = {}


def powers(base: int, count: int) -> np.ndarray:
    """base ** 0, 1, 2, ... modulo 2 ** 64; kept between calls up to the usual slice size."""
    kept = _powers.get(base)
    if kept is None or len(kept) < count:
        kept = np.full(max(count, SLICE_BYTES + 1), base, dtype=np.uint64)
        kept[0] = 1
        np.multiply.accumulate(kept, out=kept)
        if count <= SLICE_BYTES + 1:
            _powers[base] = kept
    return kept[:count]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of each 64-bit value over all its bits."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def text_slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about `limit` text bytes each, so memory stays bounded."""
    lengths = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(lengths, dtype=np.int64)
    start = 0
    while start < len(lengths):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def with_text(batch: pa.RecordBatch, field: int) -> pa.RecordBatch:
    """The batch and, as `text`, that field of its column `row`; texts need not travel twice."""
    return batch.append_column("text", batch.column("row").field(field))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and the offset where each text starts (one more at the end).

    A null text counts as empty.
    """
    column = column.fill_null("") if column.null_count else column
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, dtype=np.uint8), offsets - offsets[0]
    return np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word; a word never crosses from one text into the next."""
    inside = IS_WORD[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    first[edges] = inside[edges]
    last = inside.copy()
    last[:-1] &= ~inside[1:] | first[1:]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def hash_words(column: pa.Array, fold_case: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of every text, and the index where each text's words start.

    fold_case treats A-Z as a-z; other letters stay as they are.
    """
    data, offsets = text_bytes(column)
    if not len(data):
        return np.zeros(0, dtype=np.uint64), np.zeros(len(offsets), dtype=np.int64)
    starts, ends = word_spans(data, offsets)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.multiply((FOLDED if fold_case else PLAIN)[data], powers(BASE, len(data)), out=sums[1:])
    np.add.accumulate(sums, out=sums)
    words = (sums[ends] - sums[starts]) * powers(INVERSE, len(data))[starts]
    return mix(words), np.searchsorted(starts, offsets)


def join_hashes(first: np.ndarray, *more: np.ndarray) -> np.ndarray:
    """One hash for each row of aligned hash arrays; the order of the arrays matters."""
    out = first
    for k, other in enumerate(more, 1):
        out = mix(out * np.uint64(2 * k + 1) + (other ^ np.uint64(BASE >> k)))
    return out
