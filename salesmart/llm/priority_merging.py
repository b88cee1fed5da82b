"""Byte-pair encoding with a priority queue of merge ranks, and decoding back to text."""

from __future__ import annotations

import hashlib
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from salesmart.llm.vocabulary import ENCODED_BYTES, SHIFT, MemoisedEncoder, Vocabulary, broadcast_encoder
from salesmart.llm.word_hashes import text_slices


def merge_symbols(symbols: list[int], merges: dict[int, tuple[int, int]]) -> list[int]:
    """Join neighbours in order of merge rank, the leftmost first, until no pair is left to join.

    The symbols form a doubly linked list; joining a pair changes the links around it and queues
    the two new pairs.  Queue entries whose pair has changed meanwhile are skipped.
    """
    count = len(symbols)
    if count < 2:
        return symbols
    after = [*range(1, count), -1]
    before = list(range(-1, count - 1))
    find = merges.get
    queue = []
    for k in range(count - 1):
        pair = symbols[k] << SHIFT | symbols[k + 1]
        if found := find(pair):
            queue.append((found[0], k, pair, found[1]))
    heapify(queue)
    while queue:
        _, k, pair, merged = heappop(queue)
        gone = after[k]
        if symbols[k] < 0 or gone < 0 or symbols[k] << SHIFT | symbols[gone] != pair:
            continue
        symbols[k] = merged
        symbols[gone] = -1
        after[k] = following = after[gone]
        if following >= 0:
            before[following] = k
            pair = merged << SHIFT | symbols[following]
            if found := find(pair):
                heappush(queue, (found[0], k, pair, found[1]))
        leading = before[k]
        if leading >= 0:
            pair = symbols[leading] << SHIFT | merged
            if found := find(pair):
                heappush(queue, (found[0], leading, pair, found[1]))
    return [s for s in symbols if s >= 0]


class PriorityEncoder(MemoisedEncoder):
    """Encodes texts with merge_symbols and decodes ids by stringing vocabulary strings together."""

    def __init__(self, words: Vocabulary):
        super().__init__(words, self.merge_pieces, limit=800_000)
        self.known: dict[bytes, list[int]] = {}
        self.numerals = [str(k) for k in range(len(words.strings))]

    def merge_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        # The same word comes with many marks behind it, so short pre-tokens are remembered as well.
        known, symbols, merges = self.known, self.words.symbols, self.words.merges
        if len(known) > self.limit:
            known.clear()
        merged = []
        for piece in pieces:
            ids = known.get(piece)
            if ids is None:
                ids = merge_symbols(symbols(piece), merges)
                if len(piece) < 64:
                    known[piece] = ids
            merged.append(ids)
        return (np.fromiter(chain.from_iterable(merged), dtype=np.int64),
                np.fromiter(map(len, merged), np.int64, len(merged)))

    def decode(self, ids: list[int]) -> str:
        """Text of the ids; bytes that are no valid UTF-8 become replacement characters."""
        return b"".join(map(self.words.strings.__getitem__, ids)).decode(errors="replace")


def encode_texts(docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Token ids of every text and the text decoded from them: (id, ids array<int>, decoded).

    tokenizer is the path of a byte-level tokenizer definition.  One row comes back for each input
    row, repeated and null ids included; a null text counts as empty.  Other columns are left out.
    """
    return _per_text(docs, tokenizer, id_column, text_column, "ids array<int>, decoded string",
                     lambda coder, ids: (ids, coder.decode(ids)), [pa.list_(pa.int32()), pa.string()])


def encoding_digests(docs: DataFrame, tokenizer: str, id_column: str = "doc_id",
                     text_column: str = "text") -> DataFrame:
    """encode_texts in short form: (id, n_tokens, ids_sha256, decoded_sha256).

    ids_sha256 is taken over the decimal ids joined by commas, decoded_sha256 over the decoded text
    in UTF-8.  Only digests leave the tasks, so the result stays small beside the texts.
    """
    def digests(coder: PriorityEncoder, ids: list[int]) -> tuple[int, str, str]:
        joined = ",".join(map(coder.numerals.__getitem__, ids))
        return (len(ids), hashlib.sha256(joined.encode()).hexdigest(),
                hashlib.sha256(coder.decode(ids).encode()).hexdigest())

    return _per_text(docs, tokenizer, id_column, text_column,
                     "n_tokens bigint, ids_sha256 string, decoded_sha256 string",
                     digests, [pa.int64(), pa.string(), pa.string()])


def _per_text(docs, tokenizer, id_column, text_column, schema, results, types) -> DataFrame:
    shared = broadcast_encoder(docs.sparkSession, PriorityEncoder, tokenizer)
    kind = docs.schema[id_column].dataType.simpleString()

    def encode(batches):
        coder = shared.value.encoder
        for batch in batches:
            for part in text_slices(batch, "text", ENCODED_BYTES):
                found = [results(coder, np.frombuffer(ids, dtype="<u4").tolist())
                         for ids in coder.encode(part.column("text").to_pylist())]
                columns = [pa.array(x, t) for x, t in zip(zip(*found), types)]
                yield pa.RecordBatch.from_arrays([part.column("id"), *columns], names=names)

    out = f"id {kind}, {schema}"
    names = ["id", *[c.split(" ")[0] for c in schema.split(", ")]]
    rows = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))
    return rows.mapInArrow(encode, out).withColumnRenamed("id", id_column)
