"""Near-copies of texts by MinHash signatures, confirmed on whole shingle sets."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.components import connected_components
from salesmart.llm.grouped import map_groups
from salesmart.llm.shared_folder import SharedFolder
from salesmart.llm.word_hashes import hash_words, join_hashes, text_slices

#: A pair of similarity 0.85 shares no band once in some millions of pairs.
BANDS, ROWS = 32, 6
#: Shingles compared in one task at once, as eight-byte hashes.
BLOCK_SHINGLES = 1_500_000
#: Signatures agree in a share of places close to the similarity; this is over five deviations below.
SLACK = 0.15

_rng = np.random.default_rng(85)
FACTORS = _rng.integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint32) | np.uint32(1)
SHIFTS = _rng.integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint32)


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Sorted hashes of each text's distinct shingles of so many words, case folded for A-Z.

    A text with fewer words is one shingle as a whole; one without words has none.
    """
    words, starts = hash_words(texts)
    runs = join_hashes(*[words[k : len(words) - size + 1 + k] for k in range(size)]) if len(words) >= size else words[:0]
    out = []
    for a, b in zip(starts.tolist(), starts[1:].tolist()):
        if b - a < size:
            out.append(join_hashes(*[words[k : k + 1] for k in range(a, b)]) if b > a else words[:0])
            continue
        own = np.sort(runs[a : b - size + 1])
        out.append(own[np.append(True, own[1:] != own[:-1])])
    return out


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """Minima of many universal hash functions over each set; zeros for an empty set."""
    out = np.zeros((len(sets), BANDS * ROWS), dtype=np.uint32)
    filled = [k for k, s in enumerate(sets) if len(s)]
    if filled:
        flat = (np.concatenate([sets[k] for k in filled]) >> np.uint64(32)).astype(np.uint32)
        starts = np.append(0, np.cumsum([len(sets[k]) for k in filled[:-1]], dtype=np.int64))
        hashed = np.empty_like(flat)
        for k in range(BANDS * ROWS):
            np.multiply(flat, FACTORS[k], out=hashed)
            hashed += SHIFTS[k]
            out[filled, k] = np.minimum.reduceat(hashed, starts)
    return out


def near_copy_groups(docs: DataFrame, percent: int = 80, size: int = 5, id_column: str = "doc_id",
                     text_column: str = "text") -> DataFrame:
    """Groups of texts linked by similar shingle sets: (id, n_shingles, component_id, kept).

    Two texts are linked if the sets share at least percent of their union.  component_id is the
    smallest id reachable over links, kept marks the row that has it.  Texts without words are linked
    with nothing.  Rows that repeat an id count as one document with all their texts; a row without
    an id is kept, whatever it equals.

    Texts with the same set are compared once.  Bands of minima bring candidates together; each
    bucket links its members to the smallest one only, which gives clusters no true link leaves.
    Within a cluster, signatures and then whole sets are compared block by block, and a pair that is
    connected already is skipped.  A cluster beyond one block is first compared with its smallest
    member; only documents that this leaves apart meet all other blocks.
    """
    shared = SharedFolder(docs.sparkSession, "near-copies")
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    signed = shared.keep(rows.mapInArrow(
        _sign(size), "id bigint, n_shingles bigint, digest binary, bands array<bigint>"))
    classes = shared.keep(signed.where("n_shingles > 0 and id is not null").groupBy("digest")
                          .agg(F.min("id").alias("id"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands")))
    banded = classes.select("id", F.explode("bands").alias("band"))
    buckets = banded.groupBy("band").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1")
    clusters = connected_components(banded.join(buckets, "band").select(F.col("id").alias("a"), F.col("first").alias("b")), shared)

    sized = classes.select("id", "n_shingles").join(clusters.withColumnRenamed("node", "id").withColumnRenamed("component", "cluster"), "id")
    blocks = sized.groupBy("cluster").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("blocks"))
    members = shared.keep(rows.join(sized.join(blocks, "cluster").select("id", "cluster", "blocks").distinct(), "id")
                          .mapInArrow(_sets(size), "id bigint, cluster bigint, blocks bigint, shingles binary"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks"))
    dealt = members.withColumn("block", F.explode(F.when((F.col("id") == F.col("cluster")), F.sequence(F.lit(0), F.col("blocks") - 1))
                                                  .otherwise(F.array(own))))
    compare = _compare(percent)
    links = shared.keep(map_groups(dealt.select("id", "shingles", F.col("id").alias("label"), "cluster", "block"),
                                   ["cluster", "block"], compare, "a bigint, b bigint"))
    found = connected_components(links, shared)
    large = members.where("blocks > 1")
    if not large.isEmpty():
        links = links.union(shared.keep(map_groups(_across_blocks(large, found), ["cluster", "low", "high"],
                                                   compare, "a bigint, b bigint")))
        found = connected_components(links, shared)
    by_digest = classes.select("digest", "id").join(found.withColumnRenamed("node", "id"), "id", "left") \
        .select("digest", F.coalesce("component", "id").alias("component"))
    component = F.coalesce("component", "id")
    return signed.select("id", "n_shingles", "digest").join(by_digest, "digest", "left") \
        .select(F.col("id").alias(id_column), "n_shingles", component.alias("component_id"),
                F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))


def _across_blocks(members: DataFrame, found: DataFrame) -> DataFrame:
    """Deal members of large clusters out so that every two in different components meet, but for
    two outside the smallest member's component and within it, which are connected already."""
    labelled = members.join(found.withColumnRenamed("node", "id"), "id", "left") \
        .withColumn("label", F.coalesce("component", "id"))
    main = labelled.where("id = cluster").select("cluster", F.col("label").alias("main")).distinct()
    sided = labelled.join(main, "cluster").withColumn("rest", F.col("label") != F.col("main"))
    counts = sided.groupBy("cluster").agg(
        F.ceil(F.sum(F.when(F.col("rest"), F.length("shingles")).otherwise(0)) / (8 * BLOCK_SHINGLES)).alias("rests"),
        F.ceil(F.sum(F.when(F.col("rest"), 0).otherwise(F.length("shingles"))) / (8 * BLOCK_SHINGLES)).alias("mains"))
    placed = sided.join(counts.where("rests > 0"), "cluster") \
        .withColumn("block", F.when(F.col("rest"), F.pmod(F.xxhash64("id"), "rests"))
                    .otherwise(F.col("rests") + F.pmod(F.xxhash64("id"), "mains")))
    other = F.explode(F.when(F.col("rest"), F.sequence(F.lit(0), F.col("rests") + F.col("mains") - 1))
                      .otherwise(F.sequence(F.lit(0), F.col("rests") - 1)))
    return placed.withColumn("other", other).select(
        "id", "shingles", "label", "cluster",
        F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))


def _sign(size: int):
    def sign(batches):
        for batch in batches:
            for part in text_slices(batch, "text"):
                sets = shingle_sets(part.column("text"), size)
                minima = signatures(sets).astype(np.uint64)
                bands = np.stack([join_hashes(np.full(len(sets), k, dtype=np.uint64), *minima[:, k * ROWS : (k + 1) * ROWS].T)
                                  for k in range(BANDS)], axis=1).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(list(map(len, sets)), pa.int64()),
                     pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                     pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1, dtype=np.int32) * BANDS), pa.array(bands.ravel()))],
                    names=["id", "n_shingles", "digest", "bands"])
    return sign


def _sets(size: int):
    def sets(batches):
        for batch in batches:
            for part in text_slices(batch, "text"):
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), part.column("cluster"), part.column("blocks"),
                     pa.array([s.tobytes() for s in shingle_sets(part.column("text"), size)], pa.binary())],
                    names=["id", "cluster", "blocks", "shingles"])
    return sets


def _compare(percent: int):
    def compare(table: pa.Table) -> pa.Table:
        """Links that connect the group's documents, as few as do so."""
        ids, labels = table["id"].to_pylist(), table["label"].to_pylist()
        sets = [np.frombuffer(x, dtype=np.uint64) for x in table["shingles"].to_pylist()]
        links = linked_pairs(sets, labels, percent)
        return pa.table({"a": pa.array([ids[a] for a, _ in links], pa.int64()),
                         "b": pa.array([ids[b] for _, b in links], pa.int64())})
    return compare


def linked_pairs(sets: list[np.ndarray], labels: list[int], percent: int) -> list[tuple[int, int]]:
    """Pairs of sets that share percent of their union, as many as connect all that are connected.

    Sets with the same label count as connected from the start.
    """
    count = len(sets)
    if count < 2:
        return []
    group = np.unique(np.array(labels, dtype=np.int64), return_inverse=True)[1]
    marks = signatures(sets).astype(np.uint8)
    sizes = np.array(list(map(len, sets)))
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1] if count > 2 else None
    starts = np.append(0, np.cumsum(sizes))
    links = []
    for k in range(count - 1):
        alike = (marks[k + 1 :] == marks[k]).mean(axis=1) >= percent / 100 - SLACK
        candidates = np.flatnonzero(alike & (group[k + 1 :] != group[k])) + k + 1
        if not len(candidates):
            continue
        if codes is not None and len(candidates) > 8:
            inside = np.zeros(codes.max() + 1, dtype=bool)
            inside[codes[starts[k] : starts[k + 1]]] = True
            common = np.add.reduceat(inside[codes], starts[:-1], dtype=np.int64)[candidates]
        else:
            common = np.array([len(np.intersect1d(sets[k], sets[c], assume_unique=True)) for c in candidates])
        for c in candidates[100 * common >= percent * (sizes[k] + sizes[candidates] - common)].tolist():
            if group[c] != group[k]:
                links.append((k, c))
                group[group == group[c]] = group[k]
    return links
