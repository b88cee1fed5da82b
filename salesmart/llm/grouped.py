"""Python functions over many small groups of rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Output rows gathered from small groups before they leave the task.
OUTPUT_ROWS = 10_000
#: Text whose records one bucket of packets holds on average; a task loads a bucket whole.
BUCKET_BYTES = 16 << 20


def map_groups(df: DataFrame, keys: list[str], function: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
    """Call function with the rows of each group, as Spark's own grouped map does.

    The rows are dealt out and sorted by whole-number keys without nulls, and each task cuts its
    sorted rows into groups itself.  That costs far less than an Arrow stream for each group, which
    counts where there are many groups of a few rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[pa.Table] = []
        rows = 0
        for group in groups(batches, keys):
            result = function(group)
            if result.num_rows:
                out.append(result)
                rows += result.num_rows
            if rows >= OUTPUT_ROWS:
                yield from pa.concat_tables(out).combine_chunks().to_batches()
                out, rows = [], 0
        if out:
            yield from pa.concat_tables(out).combine_chunks().to_batches()

    return df.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, schema)


def groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Tables of the rows with equal keys, from batches sorted by them."""
    waiting: list[pa.RecordBatch] = []
    last: tuple[int, ...] | None = None
    for batch in batches:
        if not batch.num_rows:
            continue
        values = np.stack([batch.column(k).to_numpy() for k in keys])
        cuts = np.flatnonzero((values[:, 1:] != values[:, :-1]).any(axis=0)) + 1
        for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
            key = tuple(values[:, a].tolist())
            if waiting and key != last:
                yield pa.Table.from_batches(waiting)
                waiting = []
            waiting.append(batch.slice(a, b - a))
            last = key
    if waiting:
        yield pa.Table.from_batches(waiting)


def packets(bucket: np.ndarray, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """One row for each bucket that occurs, holding its part of every column as plain bytes.

    Millions of short records travel through a shuffle far cheaper this way than as rows.
    """
    order = np.argsort(bucket, kind="stable")
    found, starts = np.unique(bucket[order], return_index=True)
    ends = [*starts[1:].tolist(), len(bucket)]
    parts = {name: values[order] for name, values in columns.items()}
    return pa.RecordBatch.from_arrays(
        [pa.array(found.astype(np.int64)),
         *[pa.array([v[a:b].tobytes() for a, b in zip(starts.tolist(), ends)], pa.binary()) for v in parts.values()]],
        names=["bucket", *columns])


def unpack(table: pa.Table, column: str, dtype: type | str) -> np.ndarray:
    """A column of packets as one array."""
    return np.frombuffer(b"".join(table[column].to_pylist()), dtype=dtype)


def bucket_count(docs: DataFrame, text_column: str = "text") -> int:
    """Buckets to deal packets into: one for each BUCKET_BYTES of text, so a bucket stays small
    however large the corpus, and at least as many as the session's shuffles have partitions."""
    size = docs.agg(F.sum(F.octet_length(text_column))).first()[0] or 0
    return max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // BUCKET_BYTES))
