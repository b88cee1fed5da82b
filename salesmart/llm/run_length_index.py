"""A run-length compressed Burrows-Wheeler index that finds long matches with earlier text."""

from __future__ import annotations

import numpy as np


def dense_ranks(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the keys, equal ones by position, and each key's rank among the distinct keys."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    ranks = np.empty(len(keys), dtype=np.int64)
    ranks[order] = np.cumsum(np.append(0, ordered[1:] != ordered[:-1]))
    return order, ranks


def ahead(ranks: np.ndarray, steps: int) -> np.ndarray:
    """The value so many places further on, and 0 beyond the end."""
    return np.concatenate((ranks[steps:], np.zeros(min(steps, len(ranks)), dtype=ranks.dtype)))


class RunLengthIndex:
    """Index over many short texts for matches of at least a given number of bytes.

    The Burrows-Wheeler transform of repetitive texts has long runs, and only runs are kept: where
    each starts, its byte's step to the preceding suffix, and the text position sampled at its end.
    Of suffixes that agree in the first `least` bytes, the earliest start is kept.
    """

    def __init__(self, texts: list[bytes], least: int):
        if least < 8:
            raise ValueError("matches need at least 8 bytes")
        self.least = least
        self.lengths = np.array([len(t) for t in texts], dtype=np.int64)
        self.starts = np.cumsum(self.lengths + 1) - self.lengths - 1
        # Bytes count from 1; each text ends in a 0, and no match passes it.
        text = np.frombuffer(b"\0".join(texts) + b"\0", dtype=np.uint8).astype(np.int64) + 1
        text[self.starts + self.lengths] = 0
        left = np.repeat(self.starts + self.lengths + 1, self.lengths + 1) - np.arange(len(text))
        order, ranks = dense_ranks(self._first_bytes(text))
        known, classes = 7, None
        while True:
            if classes is None and 2 * known >= least:
                classes = self._extend(ranks, left, least - known)[1]
            if known > self.lengths.max(initial=0):
                break
            order, ranks = self._extend(ranks, left, known)
            known *= 2
        classes = ranks if classes is None else classes
        self._keep_runs(text, order)
        first = np.append(True, classes[order][1:] != classes[order][:-1])
        self.class_rows = np.flatnonzero(first)
        self.earliest = np.minimum.reduceat(order, self.class_rows)
        self.last_rows = np.empty(len(order), dtype=np.int64)
        self.last_rows[order] = np.arange(len(order))
        self.last_rows = self.last_rows[self.starts + self.lengths]

    @staticmethod
    def _extend(ranks: np.ndarray, left: np.ndarray, steps: int) -> tuple[np.ndarray, np.ndarray]:
        """Rank by what is ranked now and then by the rank so many steps further on in the same text."""
        return dense_ranks(ranks * (ranks.max() + 2) + ahead(ranks + 1, steps) * (left > steps))

    @staticmethod
    def _first_bytes(text: np.ndarray) -> np.ndarray:
        """Seven bytes from each position as one number; nothing counts after the end of a text."""
        out = np.zeros(len(text), dtype=np.int64)
        open_ = np.ones(len(text), dtype=bool)
        for k in range(7):
            here = ahead(text, k) * open_
            out = out << 9 | here
            open_ &= here > 0
        return out

    def _keep_runs(self, text: np.ndarray, order: np.ndarray) -> None:
        before = text[order - 1]
        first = np.flatnonzero(np.append(True, before[1:] != before[:-1]))
        sizes = np.diff(np.append(first, len(before)))
        byte = before[first]
        by_byte = np.argsort(byte, kind="stable")
        target = np.empty(len(first), dtype=np.int64)
        target[by_byte] = np.cumsum(sizes[by_byte]) - sizes[by_byte]
        self.run_rows = first
        self.run_steps = target - first
        self.run_end_samples = order[first + sizes - 1]

    def long_matches(self) -> np.ndarray:
        """For each byte of the joined texts, whether a match of `least` bytes starts there that also starts earlier.

        All texts are streamed through the index together, from their ends to their starts: each step
        goes from a suffix's row to the row of the suffix one byte longer.
        """
        found = np.zeros(int(self.lengths.sum()) + len(self.lengths), dtype=bool)
        longest_first = np.argsort(-self.lengths, kind="stable")
        rows, ends = self.last_rows[longest_first], (self.starts + self.lengths)[longest_first]
        lengths = self.lengths[longest_first]
        for step in range(1, int(self.lengths.max(initial=0)) + 1):
            active = int(np.searchsorted(-lengths, -step, side="right"))
            rows = rows[:active]
            rows = rows + self.run_steps[np.searchsorted(self.run_rows, rows, side="right") - 1]
            if step < self.least:
                continue
            at = ends[:active] - step
            found[at] = self.earliest[np.searchsorted(self.class_rows, rows, side="right") - 1] < at
        return found
