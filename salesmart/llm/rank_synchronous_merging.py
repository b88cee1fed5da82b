"""Byte-pair encoding of many pre-tokens at once in ragged numpy arrays, and token counts of texts."""

from __future__ import annotations


import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from salesmart.llm.vocabulary import ENCODED_BYTES, SHIFT, MemoisedEncoder, Vocabulary, broadcast_encoder
from salesmart.llm.word_hashes import text_slices

#: Pre-tokens merged at once: few enough for their arrays to stay in the processor's cache.
BATCH = 8_000
NO_MERGE = np.int32(np.iinfo(np.int32).max)


class RankTable:
    """Merge rank and merged symbol of pairs of symbols, looked up for whole arrays."""

    def __init__(self, merges: dict[int, tuple[int, int]]):
        self.bits = max(4, int(np.ceil(np.log2(4 * max(1, len(merges))))))
        size = 1 << self.bits
        self.keys = np.full(size + 64, -1, dtype=np.int64)
        self.ranks = np.full(size + 64, NO_MERGE, dtype=np.int32)
        self.merged = np.zeros(max([r for r, _ in merges.values()], default=0) + 1, dtype=np.int32)
        self.furthest = 0
        slots = self.slot(np.fromiter(merges, np.int64, len(merges))).tolist()
        taken = self.keys.tolist()
        for slot, (pair, (rank, symbol)) in zip(slots, merges.items()):
            at = slot
            while taken[at] >= 0:
                at += 1
            taken[at] = pair
            self.ranks[at] = rank
            self.merged[rank] = symbol
            self.furthest = max(self.furthest, at - slot)
        self.keys = np.array(taken, dtype=np.int64)
        #: A merged symbol that can join on at an earlier rank than its own merge: such a merge is
        #: applied once at a time, since what it makes may take a symbol from the next occurrence.
        first = {}
        for pair, (rank, _) in merges.items():
            for symbol in (pair >> SHIFT, pair & ((1 << SHIFT) - 1)):
                first[symbol] = min(rank, first.get(symbol, rank))
        self.alone = np.zeros(len(self.merged), dtype=bool)
        for rank, symbol in merges.values():
            self.alone[rank] = first.get(symbol, rank) < rank

    def slot(self, pairs: np.ndarray) -> np.ndarray:
        return ((pairs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << SHIFT | right
        at = self.slot(pairs)
        out = np.where(self.keys[at] == pairs, self.ranks[at], NO_MERGE)
        open_ = np.flatnonzero((self.keys[at] != pairs) & (self.keys[at] >= 0))
        for step in range(1, self.furthest + 1):
            if not len(open_):
                break
            there = self.keys[at[open_] + step]
            hit = there == pairs[open_]
            out[open_[hit]] = self.ranks[at[open_[hit]] + step]
            open_ = open_[~hit & (there >= 0)]
        return out


def merge_batch(symbols: np.ndarray, lengths: np.ndarray, table: RankTable) -> tuple[np.ndarray, np.ndarray]:
    """Merge every sequence at once: each round joins each sequence's lowest-ranked pair everywhere.

    symbols holds all sequences one after another.  Returns the surviving symbols and the new
    lengths, in the same order.  Sequences with no pair left to join leave the working arrays.
    """
    owner = np.repeat(np.arange(len(lengths)), lengths)
    done_symbols, done_owner = [], []
    ranks = np.full(len(symbols), NO_MERGE, dtype=np.int32)
    inside = np.flatnonzero(owner[1:] == owner[:-1])
    ranks[inside] = table.rank(symbols[inside], symbols[inside + 1])
    while len(symbols):
        starts = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1])))
        sizes = np.diff(np.append(starts, len(owner)))
        best = np.minimum.reduceat(ranks, starts)
        if (best == NO_MERGE).any():
            over = np.repeat(best == NO_MERGE, sizes)
            done_symbols.append(symbols[over])
            done_owner.append(owner[over])
            symbols, owner, ranks = symbols[~over], owner[~over], ranks[~over]
            sizes, best = sizes[best < NO_MERGE], best[best < NO_MERGE]
            if not len(symbols):
                break
        at = np.flatnonzero(ranks == np.repeat(best, sizes))
        if len(at) > len(best):
            at = at[_apart(at, owner[at], table.alone[ranks[at]])]
        symbols[at] = table.merged[ranks[at]]
        keep = np.ones(len(symbols), dtype=bool)
        keep[at + 1] = False
        at = at - np.arange(len(at))
        symbols, owner, ranks = symbols[keep], owner[keep], ranks[keep]
        changed = np.concatenate((at, at[at > 0] - 1))
        ranks[changed] = NO_MERGE
        changed = changed[changed < len(symbols) - 1]
        changed = changed[owner[changed] == owner[changed + 1]]
        ranks[changed] = table.rank(symbols[changed], symbols[changed + 1])
    if not done_owner:
        return symbols, np.zeros(len(lengths), dtype=np.int64)
    owner = np.concatenate(done_owner)
    return np.concatenate(done_symbols)[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(lengths))


def _apart(at: np.ndarray, owner: np.ndarray, alone: np.ndarray) -> np.ndarray:
    """Which of the found pairs to join now: of overlapping ones every other, from the left."""
    new = np.ones(len(at), dtype=bool)
    new[1:] = at[1:] != at[:-1] + 1
    run = np.flatnonzero(new)
    place = np.arange(len(at)) - np.repeat(run, np.diff(np.append(run, len(at))))
    first = np.ones(len(at), dtype=bool)
    first[1:] = owner[1:] != owner[:-1]
    return np.where(alone, first, place % 2 == 0)


class RankSynchronousEncoder(MemoisedEncoder):
    """Encodes texts with merge_batch."""

    def __init__(self, words: Vocabulary):
        super().__init__(words, self.merge_pieces)
        self.table = RankTable(words.merges)
        self.inner = np.array(words.inner, dtype=np.int32)
        self.last = np.array(words.last, dtype=np.int32)

    def merge_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        ids, counts = [np.zeros(0, dtype=np.int32)], [np.zeros(0, dtype=np.int64)]
        for start in range(0, len(pieces), BATCH):
            data = pieces[start : start + BATCH]
            lengths = np.fromiter(map(len, data), np.int64, len(data))
            flat = np.frombuffer(b"".join(data), dtype=np.uint8)
            symbols = self.inner[flat]
            ends = np.cumsum(lengths)
            symbols[ends - 1] = self.last[flat[ends - 1]]
            merged, left = merge_batch(symbols, lengths, self.table)
            ids.append(merged)
            counts.append(left)
        return np.concatenate(ids), np.concatenate(counts)


def count_tokens(docs: DataFrame, tokenizer: str, limit: int, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Size of every text: (id, n_bytes, n_tokens, over_limit), over_limit meaning more than limit tokens.

    tokenizer is the path of a tokenizer definition.  One row comes back for each input row, repeated
    and null ids included; a null text counts as empty.  Other columns are left out.
    """
    shared = broadcast_encoder(docs.sparkSession, RankSynchronousEncoder, tokenizer)
    kind = docs.schema[id_column].dataType.simpleString()

    def count(batches):
        coder = shared.value.encoder
        for batch in batches:
            for part in text_slices(batch, "text", ENCODED_BYTES):
                texts = part.column("text")
                tokens = np.array([len(ids) // 4 for ids in coder.encode(texts.to_pylist())], dtype=np.int64)
                size = pc.binary_length(texts.cast(pa.large_binary())).fill_null(0).cast(pa.int64())
                yield pa.RecordBatch.from_arrays([part.column("id"), size, pa.array(tokens), pa.array(tokens > limit)],
                                                 names=["id", "n_bytes", "n_tokens", "over_limit"])

    rows = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))
    return rows.mapInArrow(count, f"id {kind}, n_bytes bigint, n_tokens bigint, over_limit boolean") \
        .withColumnRenamed("id", id_column)
