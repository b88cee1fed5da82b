"""Hard negatives for contrastive training: vectors of other labels that come close to an anchor's positives.

A tree of split points cuts the table into leaves.  Each search looks for vectors whose inner product
with its anchor lies in a window, and visits only leaves that the tree can't rule out.  There it
compares exactly, so results don't depend on the tree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.shared_folder import SharedFolder
from salesmart.llm.split_point_tree import SplitPointTree
from salesmart.llm.word_hashes import mix

#: Vectors that the tree is built on and that give first bounds for searches.
SAMPLE = 8192
#: Vectors of a leaf, as long as the sample allows.
LEAF_ROWS = 1024
#: A larger leaf is dealt out in blocks of about so many vectors.
BLOCK_ROWS = 4096
#: Searches that meet a block at once.
TOGETHER = 256
#: Scaled components must stay below this, so that all inner products are exact.
LARGEST = 1 << 20

REQUEST = "anchor bigint, other bigint, goal bigint, label bigint, vector array<int>"


def whole_vectors(vectors: DataFrame, scale: int, id_column: str, vector_column: str, label_column: str) -> DataFrame:
    """Rows that take part, components scaled to whole numbers: (id, label, vector)."""
    step = vectors.select(F.col(id_column).cast("bigint").alias("id"), F.col(label_column).cast("bigint").alias("label"),
                          F.col(vector_column).cast("array<double>").alias("vector")).where("id is not null and label is not null")
    fits = f"forall(vector, x -> x is not null and not isnan(x) and abs(x * {scale}) < {LARGEST})"
    return step.where(f"vector is not null and coalesce({fits}, false)") \
        .select("id", "label", F.expr(f"transform(vector, x -> int(floor(x * {scale})))").alias("vector")) \
        .groupBy("id").agg(F.min(F.struct("label", "vector")).alias("first")).select("id", "first.*")


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows; missing components at the end are zero."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy(zero_copy_only=False)
    if (lengths == width).all():
        return values.reshape(-1, width).astype(np.float64)
    out = np.zeros((len(column), width))
    out[np.arange(width) < lengths[:, None]] = values
    return out


def best(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """For each column, the rows of the k highest allowed scores, ties to the earlier row: (rows, columns)."""
    count = len(scores)
    keys = np.where(allowed, scores.astype(np.int64) * count + np.arange(count - 1, -1, -1)[:, None], np.iinfo(np.int64).min)
    rows = np.argpartition(keys, count - k, axis=0)[count - k :] if k < count else np.tile(np.arange(count)[:, None], keys.shape[1])
    columns = np.broadcast_to(np.arange(keys.shape[1]), rows.shape)
    found = allowed[rows, columns]
    return rows[found], columns[found]


def runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.RecordBatch]:
    """Slices of the batches within which the keys stay the same."""
    for batch in batches:
        values = np.stack([batch.column(c).to_numpy() for c in keys])
        cuts = np.flatnonzero((values[:, 1:] != values[:, :-1]).any(axis=0)) + 1
        for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
            if a < b:
                yield batch.slice(a, b - a)


class VectorIndex:
    """All vectors in blocks that follow the leaves of a tree, and the search through them."""

    def __init__(self, vectors: DataFrame, shared: SharedFolder):
        spark = vectors.sparkSession
        self.shared = shared
        count, width = vectors.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
        self.width = width
        sample = vectors.sample(min(1.0, SAMPLE / max(1, count)), seed=5).toArrow()
        points = matrix(sample["vector"], width) if len(sample) else np.zeros((0, width))
        tree = SplitPointTree(points, max(1, int(LEAF_ROWS * len(sample) / max(1, count))))
        planted = spark.sparkContext.broadcast(tree)

        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.append_column("leaf", pa.array(planted.value.leaves_of(matrix(batch.column("vector"), width))))

        def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = planted.value.measure(matrix(batch.column("vector"), width))
                yield pa.RecordBatch.from_pylist([{"branch": b, "point": p, "least": low, "greatest": high}
                                                  for (b, p), (low, high) in found.items()], schema=ranges)

        ranges = pa.schema([("branch", pa.int64()), ("point", pa.int64()), ("least", pa.float64()), ("greatest", pa.float64())])
        self.placed = shared.keep(vectors.mapInArrow(place, "id bigint, label bigint, vector array<int>, leaf bigint"))
        # Both have a bound set by the sample: rows for each branch of the tree, not for each vector.
        tree.set_ranges([tuple(r) for r in self.placed.mapInArrow(
            measure, "branch bigint, point bigint, least double, greatest double").groupBy("branch", "point")
            .agg(F.min("least"), F.max("greatest")).collect()])
        sizes = np.zeros(max(1, tree.leaves), dtype=np.int64)
        for leaf, n in self.placed.groupBy("leaf").count().collect():
            sizes[leaf] = n
        blocks = -(-sizes // BLOCK_ROWS)
        self.known = spark.sparkContext.broadcast({
            "tree": tree, "blocks": blocks, "first": np.cumsum(blocks) - blocks, "points": points,
            "ids": sample["id"].to_numpy(), "labels": sample["label"].to_numpy()})

    def search(self, requests: DataFrame, k: int, same_label: bool, least: int, most: int | None) -> DataFrame:
        """For each request, the k rows of highest score in its window: its columns, and id, score, rank.

        A request (anchor, other, goal, label, vector) takes rows with its label, or with any other label,
        whose score s meets least * goal <= 100 * s <= most * goal; without `most`, every score.  The
        anchor itself is no result.  Ties go to the smaller id.
        """
        known, width = self.known, self.width

        def allowed(ids, labels, scores, part) -> np.ndarray:
            """Which rows each request of a part may take."""
            ok = (labels[:, None] == part["label"]) == same_label
            ok &= ids[:, None] != part["anchor"]
            if most is not None:
                ok &= (100 * scores >= least * part["goal"]) & (100 * scores <= most * part["goal"])
            return ok

        def numbers(part) -> dict[str, np.ndarray]:
            return {c: part.column(c).to_numpy() for c in ("anchor", "other", "goal", "label")}

        def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            at = known.value
            for batch in batches:
                for start in range(0, batch.num_rows, TOGETHER):
                    part = batch.slice(start, TOGETHER)
                    queries, own = matrix(part.column("vector"), width), numbers(part)
                    low = np.full(part.num_rows, -np.inf) if most is None else least * own["goal"] / 100
                    high = np.full(part.num_rows, np.inf) if most is None else most * own["goal"] / 100
                    # k rows of the sample that fit are a bound: lower scores can't be among the best k.
                    scores = at["points"] @ queries.T
                    if len(scores) >= k:
                        fitting = np.where(allowed(at["ids"], at["labels"], scores, own), scores, -np.inf)
                        low = np.maximum(low, np.partition(fitting, len(scores) - k, axis=0)[len(scores) - k])
                    rows, leaves = at["tree"].search(queries, low, high)
                    times = at["blocks"][leaves]
                    block = np.repeat(at["first"][leaves], times) + np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
                    sent = part.take(pa.array(np.repeat(rows, times)))
                    yield pa.RecordBatch.from_arrays([pa.array(block), pa.array(np.ones(len(block), np.int32)), *sent.columns],
                                                     names=["block", "request", *sent.schema.names])

        def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            at = known.value
            for batch in batches:
                leaf, ids = batch.column("leaf").to_numpy(), batch.column("id").to_numpy()
                block = at["first"][leaf] + (mix(ids.astype(np.uint64)) % at["blocks"][leaf].astype(np.uint64)).astype(np.int64)
                none = pa.array(np.zeros(len(ids), dtype=np.int64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(block), none.cast(pa.int32()), batch.column("id"), none, none, batch.column("label"), batch.column("vector")],
                    names=["block", "request", "anchor", "other", "goal", "label", "vector"])

        def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            """Meets each block's rows, which come first, with its requests as they come by."""
            waiting: list[pa.RecordBatch] = []
            ids = labels = vectors = None
            for part in runs(batches, ["block", "request"]):
                if not part.column("request")[0].as_py():
                    if waiting and waiting[0].column("block")[0] != part.column("block")[0]:
                        waiting = []
                    waiting.append(part)
                    ids = None
                    continue
                if ids is None:
                    rows = pa.Table.from_batches(waiting).sort_by("anchor")
                    ids, labels, vectors = rows["anchor"].to_numpy(), rows["label"].to_numpy(), matrix(rows["vector"], width)
                for start in range(0, part.num_rows, TOGETHER):
                    some = part.slice(start, TOGETHER)
                    own, scores = numbers(some), vectors @ matrix(some.column("vector"), width).T
                    found, asked = best(scores, allowed(ids, labels, scores, own), k)
                    yield pa.RecordBatch.from_arrays(
                        [*[pa.array(own[c][asked]) for c in ("anchor", "other", "goal")], pa.array(ids[found]),
                         pa.array(scores[found, asked].astype(np.int64))], names=["anchor", "other", "goal", "id", "score"])

        columns = f"block bigint, request int, {REQUEST}"
        met = self.placed.mapInArrow(deal, columns).union(requests.mapInArrow(route, columns)) \
            .repartition("block").sortWithinPartitions("block", "request") \
            .mapInArrow(compare, "anchor bigint, other bigint, goal bigint, id bigint, score bigint")
        order = Window.partitionBy("anchor", "other").orderBy(F.desc("score"), "id")
        return met.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3, least: int = 50,
                        most: int = 95, scale: int = 256, id_column: str = "vec_id", vector_column: str = "embedding",
                        label_column: str = "label") -> DataFrame:
    """Per anchor and positive, up to `negatives` rows: (anchor_id, positive_id, rank, negative_id, and both scores).

    anchors is a condition on the id column.  A score is the inner product with the anchor, of
    components multiplied by scale and rounded down.  An anchor's positives are its best rows of the same
    label.  Negatives have another label and a score of least to most per cent of the positive's, best
    first.  Ties go to the smaller id.

    Rows without an id or label take no part, nor do vectors that are null or have a component that is
    null, not finite, or 2 ** 20 or more once scaled.  Of rows with one id the one with the smallest label
    counts, then the smallest vector.  Shorter vectors count as ending in zeros.  Other columns are
    ignored, and an empty table gives an empty result.
    """
    shared = SharedFolder(vectors.sparkSession, "hard-negatives")
    rows = shared.keep(whole_vectors(vectors, scale, id_column, vector_column, label_column))
    index = VectorIndex(rows, shared)
    asked = rows.withColumnRenamed("id", id_column).where(anchors).withColumnRenamed(id_column, "anchor")
    none = F.lit(0).cast("bigint")
    pairs = shared.keep(index.search(asked.select("anchor", none.alias("other"), none.alias("goal"), "label", "vector"),
                                     positives, True, 0, None).select("anchor", F.col("id").alias("other"), F.col("score").alias("goal")))
    # A positive with a score below zero has an empty window.
    found = index.search(pairs.where("goal >= 0").join(asked, "anchor").select("anchor", "other", "goal", "label", "vector"),
                         negatives, False, least, most)
    return found.select(F.col("anchor").alias("anchor_id"), F.col("other").alias("positive_id"), "rank",
                        F.col("id").alias("negative_id"), F.col("goal").alias("positive_score"), F.col("score").alias("negative_score"))
