"""Removal of passages that already stand earlier in the corpus, byte for byte.

Windows of `least` bytes are dealt out by their anchor, the smallest hash of 32 bytes inside them, so
equal windows always meet.  Neighbouring windows mostly share an anchor and travel as one run.  A
passage in a large share of all texts would bring their runs to one task; the windows of such crowded
anchors are dealt out one by one, by their own hash, and repeats that a task sees itself go no further.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from salesmart.llm.grouped import bucket_count, map_groups, packets, unpack
from salesmart.llm.run_length_index import RunLengthIndex
from salesmart.llm.shared_folder import SharedFolder
from salesmart.llm.word_hashes import BASE, INVERSE, PLAIN, join_hashes, mix, powers, text_bytes, text_slices, with_text

ANCHOR = 32
#: Bytes of text that one index holds, unless a single anchor has more.
INDEX_BYTES = 1 << 20
#: Runs of one anchor that may meet in a task, and the share of texts in which they are estimated.
CROWD, SHARE = 20_000, 0.01
#: Copies among the runs of one slice from which a task remembers where the earliest stands.
COMMON = 32


def anchored_runs(texts: pa.Array, least: int, crowded: np.ndarray | None = None) -> dict[str, np.ndarray]:
    """Runs of windows with the same anchor: row, start, windows, lead, anchor and content.

    lead is how far the anchor lies behind the run's start; content is a hash of the run's bytes.
    Each window of a crowded anchor is a run of its own, with its content in place of the anchor.
    """
    data, offsets = text_bytes(texts)
    names = ("row", "start", "windows", "lead", "anchor", "content")
    if len(data) < least:
        return {n: np.zeros(0, dtype=np.int64) for n in names}
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.multiply(PLAIN[data], powers(BASE, len(data)), out=sums[1:])
    np.add.accumulate(sums, out=sums)
    inverse = powers(INVERSE, len(data))
    hashes = mix((sums[ANCHOR:] - sums[:-ANCHOR]) * inverse[: len(data) - ANCHOR + 1])
    # The position breaks ties, so equal windows choose the same anchor wherever they stand.
    smallest = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
    width, span = 1, least - ANCHOR + 1
    while width < span:
        step = min(width, span - width)
        smallest = np.minimum(smallest[:-step], smallest[step:])
        width += step
    anchor = (smallest & np.uint64(0xFFFFFFFF)).astype(np.int64)
    row = np.searchsorted(offsets, np.arange(len(anchor)), side="right") - 1
    inside = np.arange(len(anchor)) + least <= offsets[row + 1]
    change = np.append(True, (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1]))
    first = np.flatnonzero(change & inside)
    ends = np.append(np.flatnonzero(change), len(anchor))
    last = np.minimum(ends[np.searchsorted(ends, first, side="right")], offsets[row[first] + 1] - least + 1)
    alone = np.isin(hashes[anchor[first]], crowded) if crowded is not None and len(crowded) else np.zeros(len(first), dtype=bool)
    if alone.any():
        pieces = np.where(alone, last - first, 1)
        step = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        first, last, alone = np.repeat(first, pieces) + step, np.repeat(last, pieces), np.repeat(alone, pieces)
        last = np.where(alone, first + 1, last)
    lead = anchor[first] - first
    content = join_hashes(mix((sums[last + least - 1] - sums[first]) * inverse[first]),
                          (last - first).astype(np.uint64), lead.astype(np.uint64))
    return {"row": row[first], "start": first - offsets[row[first]], "windows": last - first, "lead": lead,
            "anchor": np.where(alone, content, hashes[anchor[first]]), "content": content}


def crowded_anchors(docs: DataFrame, least: int) -> np.ndarray:
    """Sorted anchors with more than about CROWD runs, at most one for each CROWD runs of the corpus.

    The estimate decides only how runs are dealt out; the result is the same with any list.
    """
    def count(batches):
        for batch in batches:
            for part in text_slices(batch, "text"):
                anchors, times = np.unique(anchored_runs(part.column("text"), least)["anchor"], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(anchors.astype("u8").view("i8")), pa.array(times)], names=["anchor", "n"])

    found = docs.select("text").sample(SHARE, seed=1).mapInArrow(count, "anchor bigint, n bigint") \
        .groupBy("anchor").agg(F.sum("n").alias("n")).where(F.col("n") > CROWD * SHARE).select("anchor").toArrow()
    return np.sort(found["anchor"].to_numpy().astype("i8").view("u8"))


def settled(content: np.ndarray, places: tuple[np.ndarray, ...], seen: dict[int, tuple[int, ...]]) -> np.ndarray:
    """Whether each run surely stands earlier: among these runs, or where seen has it.

    places are aligned arrays that say which of two runs is earlier, the first array before the next.
    """
    order = np.lexsort((*places[::-1], content))
    heads = np.flatnonzero(np.append(True, content[order][1:] != content[order][:-1]))
    out = np.ones(len(content), dtype=bool)
    out[order[heads]] = False
    for at in order[heads[np.diff(np.append(heads, len(order))) >= COMMON]].tolist():
        key, place = int(content[at]), tuple(int(p[at]) for p in places)
        out[at] = seen.setdefault(key, place) < place
        seen[key] = min(seen[key], place)
    return out


def repeated_spans(docs: DataFrame, least: int, shared: SharedFolder) -> DataFrame:
    """Spans of repeated windows in docs (id, twin, text): (id, twin, spans array<struct<start, end>>).

    (id, twin) must be unique and not null; it says which text stands earlier.  Spans may overlap.
    """
    buckets = bucket_count(docs)
    # A run holds at most as many windows as can share an anchor.
    count = np.min_scalar_type(least - ANCHOR + 1).str
    crowded = docs.sparkSession.sparkContext.broadcast(crowded_anchors(docs, least))

    def deal(batches):
        seen = {}
        for batch in batches:
            for part in text_slices(batch, "text"):
                runs = anchored_runs(part.column("text"), least, crowded.value)
                if len(runs["row"]):
                    ids, twins = (part.column(c).to_numpy()[runs["row"]] for c in ("id", "twin"))
                    done = settled(runs["content"], (ids, twins, runs["start"]), seen)
                    # A settled run meets no other, so it may go anywhere.
                    spread = np.where(done, mix(ids.astype("u8")), runs["anchor"])
                    yield packets(spread % np.uint64(buckets), {
                        "anchor": runs["anchor"].astype("u8"), "content": runs["content"].astype("u8"),
                        "id": ids, "twin": twins, "start": runs["start"].astype("u4"),
                        "windows": runs["windows"].astype(count), "settled": done})

    def compare(table: pa.Table) -> pa.Table:
        """Runs that stand earlier as a whole, and runs that share only their anchor with others."""
        kinds = {"anchor": "u8", "content": "u8", "id": "i8", "twin": "i8", "start": "u4", "windows": count}
        done = unpack(table, "settled", "?")
        left = np.flatnonzero(~done)
        _, place, times = np.unique(unpack(table, "anchor", "u8")[left], return_inverse=True, return_counts=True)
        several = left[times[place] > 1]
        earlier = {n: unpack(table, n, k)[done] for n, k in kinds.items()}
        run = {n: unpack(table, n, k)[several] for n, k in kinds.items()}
        order = np.lexsort((run["start"], run["twin"], run["id"], run["content"], run["anchor"]))
        run = {n: v[order] for n, v in run.items()}
        new_anchor = np.append(True, run["anchor"][1:] != run["anchor"][:-1])[: len(order)]
        first = new_anchor | np.append(True, run["content"][1:] != run["content"][:-1])[: len(order)]
        group = np.cumsum(new_anchor) - 1
        mixed = np.bincount(group, first)[group] > 1 if len(group) else first
        out = ~first | mixed
        run = {n: np.concatenate((v[out], earlier[n])) for n, v in run.items()}
        return pa.table({"id": run["id"], "twin": run["twin"], "start": run["start"].astype(np.int64),
                         "windows": run["windows"].astype(np.int32),
                         "open": np.append(first[out], np.zeros(len(earlier["id"]), dtype=bool)),
                         "anchor": run["anchor"].view(np.int64)})

    dealt = docs.mapInArrow(deal, "bucket bigint, anchor binary, content binary, id binary, twin binary, start binary, windows binary, settled binary")
    runs = shared.keep(map_groups(dealt, ["bucket"], compare,
                                  "id bigint, twin bigint, start bigint, windows int, open boolean, anchor bigint"))
    asked = runs.where("open").groupBy("id", "twin").agg(F.collect_list(F.struct("start", "windows", "anchor")).alias("runs"))

    def cut(batches):
        for batch in batches:
            for part in text_slices(batch, "text"):
                rows = []
                for name, twin, text, runs in zip(*[part.column(c).to_pylist() for c in ("id", "twin", "text", "runs")]):
                    data = text.encode()
                    rows += [(r["anchor"] % buckets, r["anchor"], name, twin, r["start"],
                              data[r["start"] : r["start"] + r["windows"] + least - 1]) for r in runs]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), [*[pa.int64()] * 5, pa.binary()])],
                    names=["bucket", "anchor", "id", "twin", "start", "bytes"])

    pieces = docs.join(asked, ["id", "twin"]).mapInArrow(
        cut, "bucket bigint, anchor bigint, id bigint, twin bigint, start bigint, bytes binary")

    def index(batches):
        for table in whole_anchors(batches):
            table = table.take(pa.array(np.lexsort([table[c].to_numpy() for c in ("start", "twin", "id")])))
            texts = RunLengthIndex(table["bytes"].to_pylist(), least)
            found = np.append(False, texts.long_matches())
            edges = np.flatnonzero(found[1:] != found[:-1])
            begin, end = edges[::2], edges[1::2]
            own = np.searchsorted(texts.starts, begin, side="right") - 1
            start = table["start"].to_numpy()[own] + begin - texts.starts[own]
            yield pa.RecordBatch.from_arrays(
                [pa.array(table["id"].to_numpy()[own]), pa.array(table["twin"].to_numpy()[own]),
                 pa.array(start), pa.array(start + end - begin + least - 1)], names=["id", "twin", "start", "end"])

    partial = pieces.repartition("anchor").sortWithinPartitions("anchor") \
        .mapInArrow(index, "id bigint, twin bigint, start bigint, end bigint")
    whole = runs.where("not open").select("id", "twin", "start", (F.col("start") + F.col("windows") + least - 1).alias("end"))
    return shared.keep(whole.union(partial).groupBy("id", "twin").agg(F.collect_list(F.struct("start", "end")).alias("spans")))


def whole_anchors(batches):
    """Tables of about INDEX_BYTES from batches sorted by anchor, none of which splits an anchor."""
    waiting, size = [], 0
    for batch in batches:
        if not batch.num_rows:
            continue
        anchors = batch.column("anchor").to_numpy()
        ends = np.cumsum([len(b) for b in batch.column("bytes").to_pylist()])
        start = 0
        for cut in [*np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1])).tolist()]:
            new = cut > 0 or (waiting and waiting[-1].column("anchor")[-1].as_py() != anchors[0])
            total = size + (ends[cut - 1] if cut else 0) - (ends[start - 1] if start else 0)
            if new and total >= INDEX_BYTES:
                if cut > start:
                    waiting.append(batch.slice(start, cut - start))
                yield pa.Table.from_batches(waiting)
                waiting, size, start = [], 0, cut
        waiting.append(batch.slice(start))
        size += int(ends[-1] - (ends[start - 1] if start else 0))
    if waiting:
        yield pa.Table.from_batches(waiting)


def remove_repeats(docs: DataFrame, least: int = 100, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every row as a struct `row`, with its text less all repeated bytes.

    A byte goes if a string of `least` bytes covers it that also starts earlier: in a text with a
    smaller id, or further ahead in the same text.  Further columns: n_bytes, n_removed, n_spans
    (runs of removed bytes) and kept, the bytes that remain, as binary, since a cut may split a
    character.  A null text counts as empty.  Rows that agree in id and text get the same result and
    count once; of different texts with one id, either may count as the earlier.  A row without an
    id keeps its whole text, and takes nothing from others.
    """
    shared = SharedFolder(docs.sparkSession, "repeated-passages")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                       F.col(id_column).cast("long").alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    text = docs.columns.index(text_column)
    own = rows.select("id", "text").where("id is not null")
    twin = F.lit(0).cast("long")
    if not own.groupBy("id").count().where("count > 1").isEmpty():
        own, twin = own.distinct(), F.xxhash64("text")
    spans = repeated_spans(own.select("id", twin.alias("twin"), "text"), least, shared)

    names = ["row", "n_bytes", "n_removed", "n_spans", "kept"]

    def remove(batches):
        for batch in batches:
            for part in text_slices(with_text(batch, text), "text"):
                results = [without((t or "").encode(), s) for t, s in zip(part.column("text").to_pylist(), part.column("spans").to_pylist())]
                yield pa.RecordBatch.from_arrays(
                    [part.column("row"), *[pa.array(c, t) for c, t in zip(zip(*results), [*[pa.int64()] * 3, pa.binary()])]],
                    names=names)

    return rows.withColumn("twin", twin).join(spans, ["id", "twin"], "left").select("row", "spans") \
        .mapInArrow(remove, StructType([rows.schema["row"], *[StructField(n, LongType()) for n in names[1:4]],
                                        StructField("kept", BinaryType())]))


def without(data: bytes, spans: list[dict[str, int]] | None) -> tuple[int, int, int, bytes]:
    """Size of a text, bytes and runs taken out, and what remains."""
    if not spans:
        return len(data), 0, 0, data
    kept, at, runs = [], 0, 0
    end = -1
    for start, stop in sorted((s["start"], s["end"]) for s in spans):
        if start > end:
            runs += 1
            kept.append(data[at:start])
        end = max(end, stop)
        at = end
    kept.append(data[at:])
    left = b"".join(kept)
    return len(data), len(data) - len(left), runs, left


def digests(cleaned: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """remove_repeats in short form: (id, n_bytes, n_removed, n_spans, kept_sha256)."""
    return cleaned.select(f"row.{id_column}", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def whole_characters(kept: str) -> Column:
    """Bytes as text, less the parts of characters that a cut has split and less replacement characters."""
    return F.replace(F.make_valid_utf8(F.col(kept).cast("string")), F.lit("\ufffd"), F.lit(""))
