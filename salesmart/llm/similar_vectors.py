"""Near-duplicate vectors by counting collisions on many random lines.

Every vector is projected on random lines.  On each line only the outer ends are looked at, where
few vectors lie: similar vectors share many ends, unrelated ones hardly any.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.components import connected_components
from salesmart.llm.grouped import map_groups
from salesmart.llm.shared_folder import SharedFolder

LINES = 7_500
#: A vector of length 1 lies this far out on a line once in 740 times, at either end.
OUTER = 3.0
#: Half the width of the window around a query's value: four deviations of the difference at cosine 0.9.
WINDOW = 1.8
#: Collisions a pair needs.  At cosine 0.9 it has nine on average, and misses once in a thousand pairs.
LEAST = 2
BLOCK = 2_000


def directions(size: int) -> np.ndarray:
    return np.random.default_rng(9).normal(size=(size, LINES))


def similar_vector_groups(vectors: DataFrame, cosine: float = 0.9, id_column: str = "vec_id",
                          vector_column: str = "embedding") -> DataFrame:
    """Links between all vectors of at least this cosine: (id, n_links, component_id, kept).

    n_links counts the other vectors linked directly, component_id is the smallest id reachable over
    links, and kept marks the row that has it.  Vectors that are null, zero, or hold null or
    non-finite components link with nothing, nor do vectors of different lengths with each other.
    Equal vectors are compared once.  A row without an id is kept and links with nothing.
    """
    shared = SharedFolder(vectors.sparkSession, "similar-vectors")
    vector = F.col(vector_column).cast("array<double>")
    usable = F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
                        & F.exists(vector, lambda x: x != 0), F.lit(False)) & F.col(id_column).isNotNull()
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.when(usable, F.transform(vector, lambda x: x + 0.0)).alias("vector"))
    classes = shared.keep(rows.where("vector is not null").groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")))
    ends = classes.select("id", "vector").mapInArrow(_ends, "id bigint, vector binary, ends binary, line int, value double")
    ends = shared.keep(ends)
    blocks = ends.groupBy("line").agg(F.count("*").alias("n")).where("n > 1") \
        .select("line", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    dealt = ends.join(F.broadcast(blocks), "line").withColumn("block", block) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))) \
        .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
    links = shared.keep(map_groups(dealt, ["line", "low", "high"], _collide(cosine), "a bigint, b bigint"))
    found = connected_components(links, shared)

    both = links.union(links.select("b", "a"))
    copies = classes.select(F.col("id").alias("b"), "copies")
    linked = both.join(copies, "b").groupBy("a").agg(F.sum("copies").alias("others")).withColumnRenamed("a", "id")
    by_class = classes.join(linked, "id", "left").join(found.withColumnRenamed("node", "id"), "id", "left") \
        .select("vector", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component"))
    component = F.coalesce("component", "id")
    return rows.join(by_class, "vector", "left").select(
        F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))


def _ends(batches):
    """Lines on which each vector lies far out; the far ends of a line count as two lines."""
    lines: dict[int, np.ndarray] = {}
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            part = batch.slice(start, 500)
            given = part.column("vector").to_pylist()
            ids = part.column("id").to_pylist()
            for size in {len(v) for v in given}:
                own = [k for k, v in enumerate(given) if len(v) == size]
                x = np.array([given[k] for k in own])
                x /= np.abs(x).max(axis=1, keepdims=True)
                x /= np.linalg.norm(x, axis=1, keepdims=True)
                if size not in lines:
                    lines[size] = directions(size)
                values = x @ lines[size]
                row, line = np.nonzero(np.abs(values) > OUTER)
                value = values[row, line]
                ends = (2 * line + (value < 0)).astype(np.int32)
                each = np.split(ends, np.searchsorted(row, np.arange(1, len(own))))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([ids[own[r]] for r in row], pa.int64()), pa.array([x[r].tobytes() for r in row], pa.binary()),
                     pa.array([each[r].tobytes() for r in row], pa.binary()), pa.array(ends), pa.array(np.abs(value))],
                    names=["id", "vector", "ends", "line", "value"])


def _collide(cosine: float):
    def collide(table: pa.Table) -> pa.Table:
        """Similar pairs of one end of a line, each at the first end that the two share."""
        order = np.argsort(table["value"].to_numpy(), kind="stable")
        table = table.take(pa.array(order))
        value, ids, block = (table[c].to_numpy() for c in ("value", "id", "block"))
        line, apart = table["line"][0].as_py(), table["low"][0].as_py() != table["high"][0].as_py()
        ends = [np.frombuffer(e, dtype=np.int32) for e in table["ends"].to_pylist()]
        flat = np.concatenate(ends)
        used, column, times = np.unique(flat, return_inverse=True, return_counts=True)
        row = np.repeat(np.arange(len(ends)), list(map(len, ends)))
        several = times[column] > 1
        place = np.cumsum(times > 1) - 1
        there = np.zeros((len(ends), int((times > 1).sum())), dtype=np.float32)
        there[row[several], place[column[several]]] = 1
        collisions = there @ there.T
        earlier = there[:, used[times > 1] < line]
        wanted = (collisions >= LEAST) & (earlier @ earlier.T == 0) & (np.abs(value[:, None] - value) <= WINDOW)
        if apart:
            wanted &= block[:, None] != block
        a, b = np.nonzero(np.triu(wanted, 1))
        vectors = table["vector"].to_pylist()
        size = np.array(list(map(len, vectors)))
        a, b = a[size[a] == size[b]], b[size[a] == size[b]]
        x = {k: np.frombuffer(vectors[k]) for k in np.union1d(a, b).tolist()}
        near = np.array([x[p] @ x[q] >= cosine for p, q in zip(a.tolist(), b.tolist())], dtype=bool)
        return pa.table({"a": pa.array(ids[a[near]], pa.int64()), "b": pa.array(ids[b[near]], pa.int64())})
    return collide
