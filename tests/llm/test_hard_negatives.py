"""Hard negatives against a search through all vectors, on small made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesmart.llm import hard_negatives
from salesmart.llm.split_point_tree import SplitPointTree

#: Clashing names on purpose: the operator uses these itself.
SCHEMA = "vec_id long, embedding array<float>, label int, id long, vector string, leaf int"


def made_vectors(count=900, width=8):
    """Groups of close vectors, one group of equal ones, in four labels."""
    random = np.random.default_rng(8)
    centres = random.normal(size=(12, width))
    rows = centres[random.integers(0, 12, count)] + 0.3 * random.normal(size=(count, width))
    rows[100:350] = rows[100]
    return (rows / np.linalg.norm(rows, axis=1)[:, None]).astype(np.float32), random.integers(0, 4, count)


def plain(ids, vectors, labels, anchors):
    whole = np.floor(256 * vectors.astype(np.float64)).astype(np.int64)
    out = set()
    for i in np.flatnonzero(anchors):
        scores = whole @ whole[i]
        order = np.lexsort((ids, -scores))
        others = order[labels[order] != labels[i]]
        for p in order[(labels[order] == labels[i]) & (order != i)][:5]:
            fits = [n for n in others if 50 * scores[p] <= 100 * scores[n] <= 95 * scores[p]][:3]
            out |= {(int(ids[i]), int(ids[p]), k + 1, int(ids[n]), int(scores[p]), int(scores[n])) for k, n in enumerate(fits)}
    return out


@pytest.fixture(scope="module")
def table(spark):
    vectors, labels = made_vectors()
    rows = [(k, v.tolist(), int(c), 1, "x", 2) for k, (v, c) in enumerate(zip(vectors, labels))]
    odd = [(5000, None, 1, 1, "x", 2), (5010, [float("nan")] * 8, 1, 1, "x", 2), (5020, [None] * 8, 1, 1, "x", 2), (5030, [1e30] * 8, 1, 1, "x", 2),
           (5040, [float("inf")] * 8, 1, 1, "x", 2), (5050, rows[0][1], None, 1, "x", 2), (None, rows[0][1], 1, 1, "x", 2), rows[3], rows[10]]
    return spark.createDataFrame([*rows, *odd], SCHEMA).repartition(3).cache()


def test_negatives_equal_a_search_through_all_vectors(table, monkeypatch):
    vectors, labels = made_vectors()
    ids = np.arange(len(vectors))
    wanted = plain(ids, vectors, labels, ids % 10 == 0)
    def mine():
        return [tuple(r) for r in hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0).collect()]

    found = mine()
    assert len(found) == len(wanted) and set(found) == wanted
    # Small leaves and blocks, bounds from a small sample: the same result.
    monkeypatch.setattr(hard_negatives, "SAMPLE", 300)
    monkeypatch.setattr(hard_negatives, "LEAF_ROWS", 40)
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 30)
    assert set(mine()) == wanted


def test_tables_without_rows_or_with_vectors_of_different_lengths(spark, table):
    none = hard_negatives.mine_hard_negatives(table.where("false"), F.lit(True))
    assert none.isEmpty() and none.columns[:4] == ["anchor_id", "positive_id", "rank", "negative_id"]
    rows = spark.createDataFrame([(0, [1.0, 0.5], 1), (1, [1.0], 1), (2, [0.75, 0.0], 2), (3, [], 2)], "vec_id long, embedding array<double>, label int")
    assert [tuple(r) for r in hard_negatives.mine_hard_negatives(rows, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 2, 65536, 49152)]


def test_tree_leaves_out_leaves_but_none_that_holds_a_result():
    vectors, _ = made_vectors(3000)
    whole = np.floor(256 * vectors.astype(np.float64))
    tree = SplitPointTree(whole[::3], leaf_size=12)
    tree.set_ranges([(b, p, low, high) for (b, p), (low, high) in tree.measure(whole).items()])
    leaves, queries = tree.leaves_of(whole), whole[:60]
    scores = queries @ whole.T
    low, high = 0.9 * scores.max(1), 0.97 * scores.max(1)
    visited = set(zip(*(a.tolist() for a in tree.search(queries, low, high))))
    wanted = {(q, int(leaves[v])) for q, v in zip(*np.nonzero((scores >= low[:, None]) & (scores <= high[:, None])))}
    assert wanted <= visited and len(visited) < 0.6 * len(queries) * tree.leaves
