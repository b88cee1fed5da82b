"""Document quality by a factorisation machine over hashed words and structure statistics."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from salesmart.llm.word_hashes import IS_WORD, hash_words, text_bytes, text_slices, with_text

WORD_BITS = 16
FACTORS = 8
#: Structure statistics and the edges of their bins; each bin is a feature of its own.
EDGES = {
    "words": [1, 5, 20, 50, 100, 300, 1000, 5000],
    "bytes_per_word": [2, 3, 4, 5, 6, 8, 10, 15],
    "distinct_words": [0.02, 0.05, 0.1, 0.2, 0.3, 0.5, 0.7, 0.9],
    "repeated_next": [0.001, 0.01, 0.03, 0.1, 0.2, 0.4, 0.6, 0.9],
    "capitals": [0.001, 0.01, 0.03, 0.06, 0.1, 0.2, 0.5, 0.8],
    "digits": [0.001, 0.005, 0.02, 0.05, 0.1, 0.2, 0.4, 0.7],
    "marks": [0.001, 0.01, 0.03, 0.06, 0.1, 0.15, 0.25, 0.5],
    "symbols": [0.0001, 0.001, 0.005, 0.01, 0.03, 0.06, 0.1, 0.3],
    "words_per_line": [1, 3, 6, 10, 20, 50, 150, 500],
}
BINS = 9
FEATURES = (1 << WORD_BITS) + len(EDGES) * BINS


def byte_class(characters: bytes) -> np.ndarray:
    table = np.zeros(256, dtype=np.int32)
    table[list(characters)] = 1
    return table


CLASSES = {
    "capitals": byte_class(bytes(range(ord("A"), ord("Z") + 1))),
    "digits": byte_class(b"0123456789"),
    "marks": byte_class(b"!\"'(),-./:;?[]_{}~"),
    "symbols": byte_class(b"#*$%&|<>"),
    "lines": byte_class(b"\n"),
    "inside": IS_WORD.astype(np.int32),
}


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of each text as rows of a sparse matrix: (first entry of each row, features, values).

    A text's words together weigh 1, each by the root of its share; each statistic weighs 0.5.
    """
    data, offsets = text_bytes(texts)
    words, starts = hash_words(texts, fold_case=False)
    rows = len(texts)
    owner = np.repeat(np.arange(rows), np.diff(starts))
    counts = np.diff(starts).astype(np.float64)
    keys, times = np.unique(owner << WORD_BITS | (words >> np.uint64(64 - WORD_BITS)).astype(np.int64),
                            return_counts=True)
    sums = {name: np.diff(np.append(0, np.cumsum(table[data]))[offsets]) for name, table in CLASSES.items()}
    same = np.append(0, np.cumsum((words[1:] == words[:-1]) & (owner[1:] == owner[:-1]))) if len(words) else np.zeros(1)
    ends = np.maximum(starts[1:] - 1, 0)
    some, inside = np.maximum(counts, 1), np.maximum(sums["inside"], 1)
    stats = {
        "words": counts,
        "bytes_per_word": sums["inside"] / some,
        "distinct_words": np.bincount(keys >> WORD_BITS, minlength=rows) / some,
        "repeated_next": np.where(counts > 0, same[np.minimum(ends, len(same) - 1)]
                                  - same[np.minimum(starts[:-1], len(same) - 1)], 0) / some,
        "words_per_line": counts / (1 + sums["lines"]),
        **{name: sums[name] / inside for name in ("capitals", "digits", "marks", "symbols")},
    }
    binned = np.stack([(1 << WORD_BITS) + k * BINS + np.searchsorted(EDGES[name], stats[name], side="right")
                       for k, name in enumerate(EDGES)], axis=1)
    all_rows = np.concatenate((keys >> WORD_BITS, np.repeat(np.arange(rows), len(EDGES))))
    features = np.concatenate((keys & ((1 << WORD_BITS) - 1), binned.ravel()))
    values = np.concatenate((np.sqrt(times / some[keys >> WORD_BITS]), np.full(binned.size, 0.5)))
    order = np.argsort(all_rows, kind="stable")
    return np.searchsorted(all_rows[order], np.arange(rows + 1)), features[order].astype(np.int32), values[order]


@dataclass
class FactorisationMachine:
    """Logistic model with a weight and a short factor vector for each feature."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def scores(self, starts: np.ndarray, features: np.ndarray, values: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margins(starts, features, values)[0], -30, 30)))

    def margins(self, starts, features, values):
        """Bias, linear part and all pairwise products, which are half of (square of sum - sum of squares)."""
        scaled = self.factors[features] * values[:, None]
        sums = np.add.reduceat(scaled, starts[:-1], axis=0)
        squares = np.add.reduceat((scaled * scaled).sum(axis=1), starts[:-1])
        linear = np.add.reduceat(self.weights[features] * values, starts[:-1])
        return self.bias + linear + 0.5 * ((sums * sums).sum(axis=1) - squares), sums

    @classmethod
    def fit(cls, examples: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, epochs: int = 6,
            step: float = 0.15, decay: float = 1e-5) -> FactorisationMachine:
        """Adaptive gradient descent in small batches, in an order that a fixed seed gives.

        With no examples the model scores everything 0.5; with one class it learns that class's share.
        """
        random = np.random.default_rng(7)
        share = (labels.sum() + 0.5) / (len(labels) + 1)
        model = cls(float(np.log(share / (1 - share))), np.zeros(FEATURES), random.normal(0, 0.05, (FEATURES, FACTORS)))
        past_weights, past_factors = np.full(FEATURES, 1e-3), np.full((FEATURES, FACTORS), 1e-3)
        for _ in range(epochs if len(labels) else 0):
            order = random.permutation(len(labels))
            for batch in np.array_split(order, max(1, len(order) // 128)):
                starts = np.append(0, np.cumsum([len(examples[k][0]) for k in batch]))
                features = np.concatenate([examples[k][0] for k in batch])
                values = np.concatenate([examples[k][1] for k in batch])
                margins, sums = model.margins(starts, features, values)
                error = (1 / (1 + np.exp(-np.clip(margins, -30, 30))) - labels[batch]) / len(batch) * 16
                each = np.repeat(error, np.diff(starts)) * values
                used, place = np.unique(features, return_inverse=True)
                slope = np.bincount(place, each) + decay * model.weights[used]
                past_weights[used] += slope**2
                model.weights[used] -= step * slope / np.sqrt(past_weights[used])
                pull = each[:, None] * (np.repeat(sums, np.diff(starts), axis=0) - model.factors[features] * values[:, None])
                slope = np.stack([np.bincount(place, pull[:, k]) for k in range(FACTORS)], axis=1) + decay * model.factors[used]
                past_factors[used] += slope**2
                model.factors[used] -= 0.3 * step * slope / np.sqrt(past_factors[used])
                model.bias -= 0.02 * float(error.mean())
        return model


def fit_quality_model(docs: DataFrame, labels: DataFrame, sample_size: int = 16_000, id_column: str = "doc_id",
                      text_column: str = "text", label_column: str = "quality") -> FactorisationMachine:
    """Learn from labelled texts, at most sample_size of them, chosen by a hash of their ids.

    Only hashed features of the sample come to the driver.  Labels other than 0 and 1, null ids and
    labels without a text are left out.  The id decides on the choice alone.
    """
    chosen = labels.where(F.col(label_column).isin(0, 1) & F.col(id_column).isNotNull()) \
        .groupBy(F.col(id_column).alias("_id")).agg(F.min(label_column).cast("int").alias("_label")) \
        .orderBy(F.xxhash64("_id"), "_id").limit(sample_size)
    rows = docs.select(F.col(id_column).alias("_id"), F.col(text_column).alias("text")) \
        .join(F.broadcast(chosen), "_id").select("_id", "_label", "text")

    def extract(batches):
        for batch in batches:
            for part in text_slices(batch, "text"):
                starts, features, values = text_features(part.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [part.column("_id").cast(pa.int64()), part.column("_label"),
                     pa.array([features[a:b].tobytes() for a, b in zip(starts, starts[1:])]),
                     pa.array([values[a:b].astype("f4").tobytes() for a, b in zip(starts, starts[1:])])],
                    names=["id", "label", "features", "values"])

    found = rows.mapInArrow(extract, "id bigint, label int, features binary, values binary").toArrow() \
        .sort_by([("id", "ascending"), ("features", "ascending")])
    examples = [(np.frombuffer(f, dtype=np.int32), np.frombuffer(v, dtype=np.float32))
                for f, v in zip(found["features"].to_pylist(), found["values"].to_pylist())]
    return FactorisationMachine.fit(examples, found["label"].to_numpy().astype(np.float64))


def score_quality(docs: DataFrame, model: FactorisationMachine, text_column: str = "text") -> DataFrame:
    """Every row as a struct `row` with its score, from 0 to 1: how likely label 1 is.

    A null text is scored as an empty one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    text = docs.columns.index(text_column)

    def score(batches):
        for batch in batches:
            for part in text_slices(with_text(batch, text), "text"):
                values = shared.value.scores(*text_features(part.column("text")))
                yield pa.RecordBatch.from_arrays([part.column("row"), pa.array(values)], names=["row", "score"])

    return rows.mapInArrow(score, StructType([rows.schema["row"], StructField("score", DoubleType())]))


def held_out(id_column: Column, folds: int) -> Column:
    """Whether a row's id falls into the part kept for testing: one in so many, by its checksum."""
    return F.crc32(id_column.cast("string").cast("binary")) % folds == 0
