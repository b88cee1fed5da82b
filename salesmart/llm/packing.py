"""Best-fit packing of token sequences into fixed-length training sequences.

The plan is made on counts of lengths, so its size depends on the sequence length alone; each
piece then looks up its place from its length and its rank among pieces of that length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.rank_synchronous_merging import RankSynchronousEncoder
from salesmart.llm.shared_folder import SharedFolder
from salesmart.llm.vocabulary import ENCODED_BYTES, broadcast_encoder
from salesmart.llm.word_hashes import text_slices

SALTS = 64


def plan_packing(available: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Which lengths share a sequence, and how many sequences are filled that way.

    Lengths are taken from the longest down.  Each looks up its exact complement, the gap it leaves,
    among the sums of one, two and three lengths still available, and combinations that fill the gap
    are used up as often as the counts allow.  What is left is placed best fit, longest first.
    """
    left = np.zeros(capacity + 1, dtype=np.int64)
    for length, count in available.items():
        left[length] = count
    plan: list[tuple[tuple[int, ...], int]] = []
    rest: dict[int, int] = {}
    for length in range(capacity, 0, -1):
        while left[length]:
            filling = exact_complement(left, length, capacity - length)
            if filling is None:
                rest[length] = int(left[length])
                left[length] = 0
                break
            used = (length, *filling)
            times = min(int(left[x]) // used.count(x) for x in used)
            for x in used:
                left[x] -= times
            plan.append((used, times))
    return plan + best_fit(rest, capacity)


def exact_complement(left: np.ndarray, length: int, gap: int) -> tuple[int, ...] | None:
    """At most three available lengths that add up to the gap, the longest possible first."""
    if gap == 0:
        return ()
    left[length] -= 1
    try:
        if left[gap]:
            return (gap,)
        there = left[: gap + 1] > 0
        sums = np.flatnonzero(there[1:gap] & there[gap - 1 : 0 : -1]) + 1
        sums = sums[(2 * sums != gap) | (left[sums] > 1)]
        if len(sums):
            return int(sums[-1]), gap - int(sums[-1])
        for longest in np.flatnonzero(there)[::-1].tolist():
            small = gap - longest
            if small > 2 * longest:
                break
            if small < 2:
                continue
            left[longest] -= 1
            pairs = np.flatnonzero((left[1:small] > 0) & (left[small - 1 : 0 : -1] > 0)) + 1
            pairs = pairs[(2 * pairs != small) | (left[pairs] > 1)]
            left[longest] += 1
            if len(pairs):
                return longest, int(pairs[-1]), small - int(pairs[-1])
        return None
    finally:
        left[length] += 1


def best_fit(rest: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Place counted lengths, longest first, each into the fullest open sequence that has room."""
    open_: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    gaps: list[int] = []

    def put(gap: int, used: tuple[int, ...], times: int) -> None:
        if gap not in open_:
            insort(gaps, gap)
        open_.setdefault(gap, []).append((used, times))

    for length in sorted(rest, reverse=True):
        count = rest[length]
        while count:
            at = bisect_left(gaps, length)
            if at == len(gaps):
                each = capacity // length
                if count >= each:
                    put(capacity - each * length, (length,) * each, count // each)
                if count % each:
                    put(capacity - count % each * length, (length,) * (count % each), 1)
                break
            gap = gaps[at]
            used, times = open_[gap].pop()
            if not open_[gap]:
                del open_[gap]
                gaps.pop(at)
            taken = min(times, count)
            if taken < times:
                put(gap, used, times - taken)
            put(gap - length, (*used, length), taken)
            count -= taken
    return [x for groups in open_.values() for x in groups]


def cut_texts(docs: DataFrame, tokenizer: str, end_id: int, capacity: int, id_column: str = "doc_id",
              text_column: str = "text") -> DataFrame:
    """Token pieces of every text: (id, piece, start, length, ids_crc32).

    A text is its ids and end_id after them.  Only texts longer than capacity are cut, into full
    pieces and a first piece that may be shorter.  A null text counts as empty, so it is one piece
    that holds end_id alone.  Repeated and null ids keep a piece for each row.
    """
    shared = broadcast_encoder(docs.sparkSession, RankSynchronousEncoder, tokenizer)
    kind = docs.schema[id_column].dataType.simpleString()
    end = end_id.to_bytes(4, "little")

    def cut(batches):
        coder = shared.value.encoder
        for batch in batches:
            for part in text_slices(batch, "text", ENCODED_BYTES):
                rows = []
                for row, ids in enumerate(coder.encode(part.column("text").to_pylist())):
                    ids += end
                    count = len(ids) // 4
                    cuts = [0, *range(count % capacity or capacity, count + 1, capacity)]
                    rows += [(row, k, a, b - a, zlib.crc32(ids[4 * a : 4 * b]))
                             for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
                own, *columns = map(list, zip(*rows))
                yield pa.RecordBatch.from_arrays(
                    [part.column("id").take(pa.array(own)),
                     *[pa.array(x, t) for x, t in zip(columns, [pa.int32(), *[pa.int64()] * 3])]],
                    names=["id", "piece", "start", "length", "ids_crc32"])

    rows = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))
    return rows.mapInArrow(cut, f"id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint") \
        .withColumnRenamed("id", id_column)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Give every piece a sequence_id and its offset there; pieces fill a sequence without gaps.

    pieces needs a column length between 1 and capacity and must give the same rows each time it is
    read; its other columns are kept, so none may be named sequence_id or offset.  Pieces are ranked
    within their length in salted groups, so a length that most pieces share is not ranked in one task.
    """
    spark = pieces.sparkSession
    names = pieces.columns
    others = [c for c in names if c != "length"]
    salted = pieces.withColumn("_salt", F.pmod(F.xxhash64(*others), F.lit(SALTS)))
    groups = salted.groupBy("length", "_salt").agg(F.count("*").alias("_count")) \
        .withColumn("_before", F.sum("_count").over(
            Window.partitionBy("length").orderBy("_salt").rowsBetween(Window.unboundedPreceding, -1))) \
        .fillna(0, "_before")
    counts = {r["length"]: r["n"] for r in groups.groupBy("length").agg(F.sum("_count").alias("n")).collect()}
    places = spark.sparkContext.broadcast(place_table(plan_packing(counts, capacity)))

    def place(batches):
        keys, firsts, sequences, offsets = places.value
        for batch in batches:
            length = batch.column("length").to_numpy()
            rank = batch.column("_rank").to_numpy()
            at = np.searchsorted(keys, length << 44 | rank, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in names],
                 pa.array(sequences[at] + rank - firsts[at]), pa.array(offsets[at])],
                names=[*names, "sequence_id", "offset"])

    ranked = salted.join(F.broadcast(groups.select("length", "_salt", "_before")), ["length", "_salt"]) \
        .withColumn("_rank", F.col("_before") - 1 + F.row_number().over(
            Window.partitionBy("length", "_salt").orderBy(*others)))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.select(*names, F.col("_rank").cast("long")) \
        .mapInArrow(place, f"{schema}, sequence_id bigint, offset bigint")


def place_table(plan: list[tuple[tuple[int, ...], int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For runs of ranks within a length: length and first rank, first rank, first sequence, offset."""
    used: dict[int, int] = {}
    rows = []
    sequence = 0
    for lengths, times in plan:
        offset = 0
        for length in lengths:
            first = used.get(length, 0)
            rows.append((length << 44 | first, first, sequence, offset))
            used[length] = first + times
            offset += length
        sequence += times
    table = np.array(sorted(rows), dtype=np.int64).reshape(-1, 4)
    return table[:, 0].copy(), table[:, 1].copy(), table[:, 2].copy(), table[:, 3].copy()


def pack_texts(docs: DataFrame, tokenizer: str, end_id: int = 0, capacity: int = 2048,
               id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Pack all texts into sequences of at most capacity tokens, as few as can be found.

    Returns cut_texts' rows with their sequence_id and offset; see there for nulls and repeated rows.
    """
    shared = SharedFolder(docs.sparkSession, "packing")
    return pack_pieces(shared.keep(cut_texts(docs, tokenizer, end_id, capacity, id_column, text_column)), capacity)
