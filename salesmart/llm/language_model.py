"""Word-pair language model with interpolated modified Kneser-Ney smoothing.

Spark counts the corpus; the counts lie in sorted arrays of hashes on shared storage, and every worker
maps them into memory to score texts.  Neither the driver nor any task holds the whole model.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.grouped import bucket_count, map_groups, packets, unpack
from salesmart.llm.shared_folder import SharedFolder, write_whole
from salesmart.llm.word_hashes import hash_words, join_hashes, text_slices

#: Stand for the place before a text's first word, and for the token after its last.
START, END = np.uint64(1), np.uint64(2)
#: Word pairs counted together in a task before they are dealt out.
PAIRS = 2_000_000


@dataclass(frozen=True)
class LanguageModel:
    """Where the counts lie, and the few numbers that belong to the whole corpus."""

    folder: str
    buckets: int
    tokens: int
    words: int
    pairs: int
    pair_discounts: tuple[float, float, float]
    word_discounts: tuple[float, float, float]
    word_backoff: float


def tokens_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's tokens, what stands before each token, and the text each belongs to."""
    words, starts = hash_words(texts)
    tokens = np.insert(words, starts[1:], END)
    before = np.append(START, tokens[:-1])
    before[starts[:-1] + np.arange(len(starts) - 1)] = START
    return tokens, before, np.repeat(np.arange(len(starts) - 1), np.diff(starts) + 1)


def discounts(tally: np.ndarray) -> tuple[float, float, float]:
    """What to take off counts of 1, 2 and more, from how many things were seen 1, 2, 3 and 4 times.

    A discount stays between 0 and its count.  Small corpora may lack one of the figures; the discount
    then is half its count.
    """
    n = tally.astype(np.float64)
    share = n[0] / (n[0] + 2 * n[1]) if n[0] else 0.0
    return tuple(float(np.clip(k - (k + 1) * share * n[k] / n[k - 1], 0, k)) if n[k - 1] and n[k] else k / 2 for k in (1, 2, 3))


def write_arrays(path: str, arrays: list[np.ndarray]) -> None:
    """Arrays one after another, behind their types and lengths."""
    head = ";".join(f"{a.dtype.str},{len(a)}" for a in arrays).encode().ljust(256)
    write_whole(path, lambda out: [out.write(x) for x in (head, *[np.ascontiguousarray(a).tobytes().ljust(-(-a.nbytes // 8) * 8, b"\0") for a in arrays])])


@lru_cache(maxsize=100_000)
def map_arrays(path: str) -> list[np.ndarray] | None:
    """The arrays of a file, mapped into memory; None for a bucket that got no rows."""
    if not os.path.exists(path):
        return None
    data = np.memmap(path, dtype=np.uint8, mode="r")
    out, at = [], 256
    for kind in data[:256].tobytes().decode().strip().split(";"):
        dtype, length = kind.split(",")
        size = np.dtype(dtype).itemsize * int(length)
        out.append(data[at : at + size].view(dtype))
        at += -(-size // 8) * 8
    return out


def sums_by(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Distinct keys in order, where each first stood, and each value summed over equal keys."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    first = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])[: len(keys)])
    return ordered[first], order[first], [np.add.reduceat(v[order], first) if len(first) else v[:0] for v in values]


def train(docs: DataFrame, text_column: str = "text") -> LanguageModel:
    """Count all texts; a null text counts as empty and adds one end token."""
    shared = SharedFolder(docs.sparkSession, "language-model")
    folder, buckets = f"{shared.mounted()}/counts", bucket_count(docs, text_column)

    def count(batches):
        waiting: list[tuple[np.ndarray, np.ndarray]] = []

        def dealt():
            before, tokens = (np.concatenate(x) for x in zip(*waiting))
            _, first, (times,) = sums_by(join_hashes(before, tokens), np.ones(len(tokens), dtype=np.int64))
            first, times = (x[np.argsort(before[first], kind="stable")] for x in (first, times))
            return packets(before[first] % np.uint64(buckets),
                           {"before": before[first], "token": tokens[first], "times": times.astype("u4")})

        for batch in batches:
            for part in text_slices(batch, "text"):
                tokens, before, _ = tokens_of(part.column("text"))
                waiting.append((before, tokens))
                if sum(len(t) for t, _ in waiting) > PAIRS:
                    yield dealt()
                    waiting = []
        if waiting:
            yield dealt()

    def pair_files(table: pa.Table) -> pa.Table:
        """Write a bucket's pairs and what precedes them; pass on each token's counts."""
        bucket = table["bucket"][0].as_py()
        before, token = unpack(table, "before", "u8"), unpack(table, "token", "u8")
        keys, first, (times,) = sums_by(join_hashes(before, token), unpack(table, "times", "u4").astype(np.int64))
        large = np.flatnonzero(times > 255)
        heads, _, sums = sums_by(before[first], times, *[(times == k).astype(np.int64) for k in (1, 2)], (times > 2).astype(np.int64))
        write_arrays(f"{folder}/pairs-{bucket}", [
            keys, np.where(times > 255, 0, times).astype("u1"), keys[large], times[large],
            heads, sums[0], *[s.astype("u4") for s in sums[1:]]])
        words, _, (tokens, heads_of) = sums_by(token[first], times, np.ones(len(first), dtype=np.int64))
        out = pa.Table.from_batches([packets(words % np.uint64(buckets), {
            "token": words, "times": tokens.astype("u8"), "heads": heads_of.astype("u4")})])
        tally = np.bincount(np.minimum(times, 5), minlength=6)[1:5]
        return out.append_column("tally", pa.array([tally.tolist(), *[None] * (out.num_rows - 1)], pa.list_(pa.int64())))

    def word_files(table: pa.Table) -> pa.Table:
        """Write how often a bucket's words occur, and after how many different ones."""
        words, _, (times, heads) = sums_by(*[unpack(table, c, k) for c, k in (("token", "u8"), ("times", "i8"), ("heads", "u4"))])
        write_arrays(f"{folder}/words-{table['bucket'][0].as_py()}", [words, times, heads.astype("u4")])
        tally = np.bincount(np.minimum(heads, 5).astype(np.int64), minlength=6)[1:6]
        return pa.table({"tokens": [int(times.sum())], "pairs": [int(heads.sum())], "tally": pa.array([tally.tolist()], pa.list_(pa.int64()))})

    texts = docs.select(F.col(text_column).alias("text"))
    dealt = texts.mapInArrow(count, "bucket bigint, before binary, token binary, times binary")
    words = shared.keep(map_groups(dealt, ["bucket"], pair_files,
                                   "bucket bigint, token binary, times binary, heads binary, tally array<bigint>"))
    totals = map_groups(words.drop("tally"), ["bucket"], word_files, "tokens bigint, pairs bigint, tally array<bigint>") \
        .agg(F.sum("tokens"), F.sum("pairs"), *[F.sum(F.col("tally")[k]) for k in range(5)]).first()
    tokens, pairs, *tally = (int(x or 0) for x in totals)
    pair_tally = [int(x or 0) for x in words.agg(*[F.sum(F.col("tally")[k]) for k in range(4)]).first()]
    off = discounts(np.array(tally))
    backoff = (off[0] * tally[0] + off[1] * tally[1] + off[2] * sum(tally[2:])) / pairs if pairs else 1.0
    return LanguageModel(folder, buckets, tokens, sum(tally), pairs, discounts(np.array(pair_tally)), off, backoff)


def look_up(model: LanguageModel, kind: str, owners: np.ndarray, keys: np.ndarray, array: int, values: tuple[int, ...]) -> list[np.ndarray]:
    """Values that belong to keys in one sorted array of the files that owners fall into; 0 if absent."""
    bucket = (owners % np.uint64(model.buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    cuts = np.searchsorted(bucket[order], np.arange(model.buckets + 1))
    out = [np.zeros(len(keys), dtype=np.int64) for _ in values]
    for b in np.unique(bucket).tolist():
        arrays = map_arrays(f"{model.folder}/{kind}-{b}")
        if arrays is None or not len(arrays[array]):
            continue
        own = order[cuts[b] : cuts[b + 1]]
        at = np.minimum(np.searchsorted(arrays[array], keys[own]), len(arrays[array]) - 1)
        hit = arrays[array][at] == keys[own]
        for result, k in zip(out, values):
            result[own[hit]] = arrays[k][at[hit]]
    return out


def taken_off(counts: np.ndarray, off: tuple[float, float, float]) -> np.ndarray:
    return np.maximum(counts - np.array([0.0, *off])[np.minimum(counts, 3)], 0)


def log_probabilities(model: LanguageModel, texts: pa.Array) -> dict[str, np.ndarray]:
    """For each text: tokens, tokens known, and log10 probability by single words and by the model."""
    tokens, before, owner = tokens_of(texts)
    rows = len(texts)
    words, place = np.unique(tokens, return_inverse=True)
    times, heads = look_up(model, "words", words, words, 0, (1, 2))
    base = np.log10((times + 0.1) / (model.tokens + 0.1 * (model.words + 1)))
    lower = taken_off(heads, model.word_discounts) / max(model.pairs, 1) + model.word_backoff / (model.words + 1)

    keys, first, _ = sums_by(join_hashes(before, tokens))
    pair_place = np.searchsorted(keys, join_hashes(before, tokens))
    (seen,) = look_up(model, "pairs", before[first], keys, 0, (1,))
    (large,) = look_up(model, "pairs", before[first], keys, 2, (3,))
    heads_used, head_place = np.unique(before[first], return_inverse=True)
    total, ones, twos, more = look_up(model, "pairs", heads_used, heads_used, 4, (5, 6, 7, 8))
    off = model.pair_discounts
    backoff = np.where(total > 0, (off[0] * ones + off[1] * twos + off[2] * more) / np.maximum(total, 1), 1.0)
    higher = taken_off(np.maximum(seen, large), off) / np.maximum(total, 1)[head_place]
    score = np.log10(higher + backoff[head_place] * lower[place[first]])[pair_place]
    return {"n_tokens": np.bincount(owner, minlength=rows), "n_known": np.bincount(owner, times[place] > 0, minlength=rows).astype(np.int64),
            "base_score": np.bincount(owner, base[place], minlength=rows), "score": np.bincount(owner, score, minlength=rows)}


def score_texts(docs: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, n_tokens, n_known, train_tokens, base_score, score) for each row, null and repeated ids included.

    Scores are log10 probabilities of whole texts: base_score by single words with 0.1 added to each
    count, score by the model.  Perplexity is 10 ** (-score / n_tokens).
    """
    kind = docs.schema[id_column].dataType.simpleString()
    names = ["id", "n_tokens", "n_known", "train_tokens", "base_score", "score"]

    def score(batches):
        for batch in batches:
            for part in text_slices(batch, "text", 4 << 20):
                found = log_probabilities(model, part.column("text"))
                found["train_tokens"] = np.full(part.num_rows, model.tokens)
                yield pa.RecordBatch.from_arrays([part.column("id"), *[pa.array(found[n]) for n in names[1:]]], names=names)

    return docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")) \
        .mapInArrow(score, f"id {kind}, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double") \
        .withColumnRenamed("id", id_column)


def train_and_score(docs: DataFrame, held_out: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Learn from the rows that are not held out and score all rows; see score_texts."""
    model = train(docs.where(~F.coalesce(held_out, F.lit(False))), text_column)
    return score_texts(docs, model, id_column, text_column)
