"""Token ids in compressed files that answer access, count and position queries in place.

A file holds one shard of texts as a wavelet matrix: one plane of bits for each bit of an id, each
plane followed by running counts of its set bits.  A lookup in a mapped file touches one block of each
plane and its count, not the whole file.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.rank_synchronous_merging import RankSynchronousEncoder
from salesmart.llm.shared_folder import SharedFolder, write_whole
from salesmart.llm.vocabulary import ENCODED_BYTES, broadcast_encoder
from salesmart.llm.word_hashes import text_slices

MAGIC = b"WMX2"
BLOCK = 512
SHARD_TOKENS = 1 << 21
#: Stands in a file for the id of a text that has none.
NO_ID = -(1 << 63)


class WaveletMatrix:
    """A sequence of unsigned ids as bit planes with rank and select."""

    def __init__(self, size: int, planes: list[np.ndarray], counts: list[np.ndarray] | None = None):
        self.size = size
        self.planes = planes
        self.counts = counts or [block_counts(p) for p in planes]
        self.zeros = [size - int(c[-1]) for c in self.counts]

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        bits = max(1, int(ids.max(initial=0)).bit_length())
        values = ids.astype(np.uint16 if bits <= 16 else np.uint32)
        planes = []
        for level in range(bits - 1, -1, -1):
            set_ = (values >> level) & 1 == 1
            planes.append(np.packbits(set_))
            values = np.concatenate((values[~set_], values[set_]))
        return cls(len(ids), planes)

    def ones_before(self, level: int, at: int) -> int:
        """Set bits of a plane before a position."""
        block = at // BLOCK
        part = self.planes[level][block * BLOCK // 8 : (at + 7) // 8]
        return int(self.counts[level][block]) + int(np.unpackbits(part)[: at - block * BLOCK].sum())

    def access(self, at: int) -> int:
        """The id at a position."""
        value = 0
        for level, plane in enumerate(self.planes):
            ones = self.ones_before(level, at)
            if plane[at // 8] >> (7 - at % 8) & 1:
                value, at = value << 1 | 1, self.zeros[level] + ones
            else:
                value, at = value << 1, at - ones
        return value

    def count(self, value: int, start: int = 0, end: int | None = None) -> int:
        """How often an id occurs between two positions."""
        low, high = self._range(value, start, self.size if end is None else end)
        return high - low

    def select(self, value: int, k: int) -> int:
        """Position of an id's k-th occurrence, counted from 0."""
        low, high = self._range(value, 0, self.size)
        if not 0 <= k < high - low:
            raise IndexError(f"id {value} occurs {high - low} times")
        at = low + k
        for level in range(len(self.planes) - 1, -1, -1):
            one = value >> (len(self.planes) - 1 - level) & 1
            at = self._select_bit(level, one, at - self.zeros[level] if one else at)
        return at

    def _range(self, value: int, low: int, high: int) -> tuple[int, int]:
        if value >> len(self.planes):
            return 0, 0
        for level in range(len(self.planes)):
            ones = self.ones_before(level, low), self.ones_before(level, high)
            if value >> (len(self.planes) - 1 - level) & 1:
                low, high = self.zeros[level] + ones[0], self.zeros[level] + ones[1]
            else:
                low, high = low - ones[0], high - ones[1]
        return low, high

    def _select_bit(self, level: int, one: int, k: int) -> int:
        blocks = self.counts[level].astype(np.int64)
        if not one:
            blocks = np.minimum(np.arange(len(blocks)) * BLOCK, self.size) - blocks
        block = int(np.searchsorted(blocks, k, side="right")) - 1
        bits = np.unpackbits(self.planes[level][block * BLOCK // 8 : (block + 1) * BLOCK // 8])
        return block * BLOCK + int(np.flatnonzero(bits == one)[k - blocks[block]])

    def decode(self) -> np.ndarray:
        """The whole sequence, rebuilt from the lowest plane up."""
        values = np.zeros(self.size, dtype=np.uint16 if len(self.planes) <= 16 else np.uint32)
        for shift, (plane, zeros) in enumerate(zip(self.planes[::-1], self.zeros[::-1])):
            set_ = np.unpackbits(plane, count=self.size).view(bool)
            above = np.empty_like(values)
            above[~set_] = values[:zeros]
            above[set_] = values[zeros:] | (1 << shift)
            values = above
        return values


def block_counts(plane: np.ndarray) -> np.ndarray:
    """Set bits before each block of a plane, and in all of it."""
    ones = np.bitwise_count(plane).astype(np.uint32)
    return np.append(0, np.cumsum(np.add.reduceat(ones, np.arange(0, len(ones), BLOCK // 8)), dtype=np.uint32)) \
        if len(ones) else np.zeros(1, dtype=np.uint32)


def write_shard(path: str, text_ids: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> None:
    """File layout: magic, texts, tokens, planes; text ids; token counts; each plane and its running counts."""
    matrix = WaveletMatrix.build(ids)

    def write(out):
        out.write(MAGIC + struct.pack("<QQI", len(text_ids), len(ids), len(matrix.planes)))
        out.write(text_ids.astype("<i8").tobytes() + lengths.astype("<u4").tobytes())
        for plane, counts in zip(matrix.planes, matrix.counts):
            out.write(plane.tobytes() + counts.astype("<u4").tobytes())

    write_whole(path, write)


def read_shard(path: str) -> tuple[np.ndarray, np.ndarray, WaveletMatrix]:
    """Text ids, token counts and the wavelet matrix of a file, mapped into memory."""
    data = np.memmap(path, dtype=np.uint8, mode="r")
    if data[:4].tobytes() != MAGIC:
        raise ValueError(f"{path} holds no token shard")
    texts, size, levels = struct.unpack("<QQI", data[4:24].tobytes())
    at, width = 24 + 12 * texts, (size + 7) // 8
    blocks = 4 * (1 + -(-size // BLOCK))
    planes, counts = [], []
    for start in range(at, at + levels * (width + blocks), width + blocks):
        planes.append(data[start : start + width])
        counts.append(data[start + width : start + width + blocks].view("<u4"))
    return (np.frombuffer(data[24 : 24 + 8 * texts], "<i8"), np.frombuffer(data[24 + 8 * texts : at], "<u4"),
            WaveletMatrix(size, planes, counts))


def write_texts(docs: DataFrame, tokenizer: str, end_id: int, folder: str, id_column: str = "doc_id",
                text_column: str = "text") -> DataFrame:
    """Encode all texts and write them in ascending id order: one row for each file.

    Files hold about two million tokens; a text is never split over files.  Returns (path, n_tokens, part,
    number), files in order of (part, number).  A null text counts as empty and holds end_id alone.  Texts
    without an id come last; rows with the same id follow each other in order of their texts.
    """
    shared = broadcast_encoder(docs.sparkSession, RankSynchronousEncoder, tokenizer)
    end = end_id.to_bytes(4, "little")

    def shards(batches) -> Iterator[tuple[list[int], list[bytes]]]:
        """Ids and encoded tokens of the texts of one file after the other."""
        coder = shared.value.encoder
        names, texts, size = [], [], 0
        for batch in batches:
            for part in text_slices(batch, "text", ENCODED_BYTES):
                for name, ids in zip(part.column("id").fill_null(NO_ID).to_pylist(), coder.encode(part.column("text").to_pylist())):
                    names.append(name)
                    texts.append(ids + end)
                    size += len(ids) // 4 + 1
                    if size >= SHARD_TOKENS:
                        yield names, texts
                        names, texts, size = [], [], 0
        if names:
            yield names, texts

    def write(batches):
        from pyspark import TaskContext

        part = TaskContext.get().partitionId()
        for number, (names, texts) in enumerate(shards(batches)):
            path = f"{folder}/part-{part:06d}-{number:04d}.wmx"
            ids = np.frombuffer(b"".join(texts), dtype="<u4")
            write_shard(path, np.array(names, dtype=np.int64), np.fromiter(map(len, texts), np.int64, len(texts)) // 4, ids)
            yield pa.RecordBatch.from_pylist([{"path": path, "n_tokens": len(ids), "part": part, "number": number}], schema=out)

    out = pa.schema([("path", pa.string()), *[(c, pa.int64()) for c in ("n_tokens", "part", "number")]])
    rows = docs.select(docs[id_column].cast("long").alias("id"), docs[text_column].alias("text"))
    return rows.repartitionByRange(F.col("id").asc_nulls_last()).sortWithinPartitions(F.col("id").asc_nulls_last(), "text") \
        .mapInArrow(write, "path string, n_tokens bigint, part bigint, number bigint")


def read_texts(files: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Read texts back from their files: (id, start, n_tokens, ids_crc32), start counted over all files."""
    def read(batches):
        for batch in batches:
            for row in batch.to_pylist():
                names, lengths, matrix = read_shard(row["path"])
                ids = matrix.decode().astype("<u4")
                ends = np.cumsum(lengths, dtype=np.int64)
                sums = [zlib.crc32(ids[a:b]) for a, b in zip((ends - lengths).tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names, mask=names == NO_ID), pa.array(row["start"] + ends - lengths), pa.array(lengths.astype(np.int64)),
                     pa.array(sums, pa.int64())], names=[id_column, "start", "n_tokens", "ids_crc32"])

    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("path", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))
    return placed.repartition(files.sparkSession.sparkContext.defaultParallelism * 4, "path") \
        .mapInArrow(read, f"`{id_column}` bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def store_texts(docs: DataFrame, tokenizer: str, end_id: int, id_column: str = "doc_id",
                text_column: str = "text") -> DataFrame:
    """Write all texts to a new folder of wavelet files and return what reading them back gives."""
    shared = SharedFolder(docs.sparkSession, "token-files")
    folder = f"{shared.mounted()}/files"
    return read_texts(shared.keep(write_texts(docs, tokenizer, end_id, folder, id_column, text_column)), id_column)
