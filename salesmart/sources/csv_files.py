"""Reading delivered CSV files as text records bound to their own headers.

Each file may order its header differently, so columns are bound by name
per file, never by position.

A quoted field may hold line breaks, so a line alone does not tell whether
it begins a record.  Large files are still read by many tasks: quotes are
counted for each block of a file, and whether a block begins inside a
quoted field follows from the counts before it.  Each task then joins its
lines into records, and records that reach over two blocks are put together
afterwards.  The same counts number the records.  Fields that hold quotes,
commas or line breaks must be quoted, with quotes inside doubled.

Field counts: when a record's field count differs from the schema width,
Spark keeps the raw record text in the corrupt-record column; counting the
commas outside quotes in it gives the exact count, so over-long records are
found even past the schema width.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart import spec
from salesmart.operators.cleaning import computed_once, materialize

_CORRUPT = "_raw_record"
# A value no field holds, so that a quoted empty field stays distinguishable.
_NO_NULL_TOKEN = "\u0000"
_QUOTED = r'"(?:[^"]|"")*+"'


def _schema(width: int) -> T.StructType:
    return T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(width)]
                        + [T.StructField(_CORRUPT, T.StringType())])


def _field_count(width: int) -> Column:
    unquoted = F.regexp_replace(F.col(_CORRUPT), _QUOTED, "")
    counted = F.length(unquoted) - F.length(F.regexp_replace(unquoted, ",", "")) + 1
    return F.when(F.col(_CORRUPT).isNull(), F.lit(width)).otherwise(counted)


def read_lines(spark: SparkSession, locations: list[str]) -> DataFrame:
    """Physical lines of all files, with the block of the file that each was read from.

    A large file is read by several tasks, one block each: (location, block, line, value), where block is
    the block's offset, and line grows within a block.  A carriage return stays at the end of its line.
    """
    return spark.read.option("lineSep", "\n").text(locations).select(
        F.col("_metadata.file_path").alias("location"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"), F.decode(F.col("value").cast("binary"), "ISO-8859-1").alias("value"))


def with_open_quotes(lines: DataFrame) -> DataFrame:
    """Lines with `inside`: 1 if their block begins inside a quoted field, else 0.

    Quotes come in pairs, doubled ones too, so a block begins inside a field if the blocks before it
    hold an odd number of them.  Each block's number is counted by itself; only these are added up.
    """
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    before = Window.partitionBy("location").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("location", "block").agg(F.sum(quotes).alias("quotes")).select(
        "location", "block", (F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2).cast("int").alias("inside"))
    return lines.join(blocks, ["location", "block"])


def join_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines of whole blocks, in order, as records: (location, block, number, value, begun, ended).

    A record goes on to the next line while a quote is open.  Blank lines between records are left out.
    number counts the records begun in the block, from 0; a block's first part is not `begun` there if
    the block begins inside a record, and its last one not `ended` if the record goes on.
    """
    key: tuple[str, int] | None = None
    waiting: list[pa.Array] = []
    inside = number = 0
    begun = True

    def rows(texts: pa.Array, ended: bool) -> pa.RecordBatch:
        nonlocal number, begun
        starts = np.ones(len(texts), dtype=bool)
        starts[0] = begun
        full = ~pc.is_in(texts, pa.array(["", "\r"])).to_numpy(zero_copy_only=False) | ~starts | (not ended)
        numbers = number + np.cumsum(full & starts) - 1
        number, begun = int(numbers[-1]) + 1, True
        return pa.RecordBatch.from_arrays(
            [pa.array([key[0]] * len(texts), pa.string()), pa.array(np.full(len(texts), key[1])), pa.array(numbers), texts.cast(pa.string()),
             pa.array(starts), pa.array(np.full(len(texts), ended))],
            names=["location", "block", "number", "value", "begun", "ended"]).filter(pa.array(full))

    for batch in batches:
        where, block, values = (batch.column(c) for c in ("location", "block", "value"))
        changes = pc.or_(pc.not_equal(where[1:], where[:-1]), pc.not_equal(block[1:], block[:-1]))
        cuts = [0, *(np.flatnonzero(changes.to_numpy(zero_copy_only=False)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            if start == end:
                continue
            if key != (here := (where[start].as_py(), block[start].as_py())):
                if waiting:
                    yield rows(pc.binary_join(whole([*waiting]), "\n"), ended=False)
                key, waiting, number = here, [], 0
                inside = batch.column("inside")[start].as_py()
                begun = not inside
            part = values.slice(start, end - start)
            quotes = inside + np.cumsum(pc.count_substring(part, '"').to_numpy())
            inside = int(quotes[-1]) % 2
            last = np.flatnonzero(quotes % 2 == 0) + 1
            if len(last):
                lines = pa.concat_arrays([*waiting, part.slice(0, last[-1])])
                held = len(lines) - last[-1]
                yield rows(pc.binary_join(pa.ListArray.from_arrays(pa.array(np.append(0, last + held), pa.int32()), lines), "\n"), ended=True)
                waiting = []
                part = part.slice(last[-1])
            if len(part):
                waiting.append(part)
    if waiting:
        yield rows(pc.binary_join(whole(waiting), "\n"), ended=False)


def whole(parts: list[pa.Array]) -> pa.ListArray:
    """All values as one list."""
    values = pa.concat_arrays(parts)
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def join_blocks(parts: DataFrame) -> DataFrame:
    """Whole records, also those that reach over blocks: (location, block, number, value).

    Only the parts at the ends of blocks are brought together, at most two for each block.
    """
    place = Window.partitionBy("location").orderBy("block", "number")
    chains = parts.where("not (begun and ended)").withColumn("chain", F.sum(F.col("begun").cast("int")).over(place)) \
        .groupBy("location", "chain").agg(F.sort_array(F.collect_list(F.struct("block", "number", "value"))).alias("parts"))
    return parts.where("begun and ended").select("location", "block", "number", "value").unionByName(chains.select(
        "location", F.col("parts")[0]["block"].alias("block"), F.col("parts")[0]["number"].alias("number"),
        F.array_join("parts.value", "\n").alias("value")))


def read_records(spark: SparkSession, files: DataFrame, keep: Callable[[DataFrame], DataFrame] = materialize) -> DataFrame:
    """Every record of every file, header included, positionally.

    `files` holds file_id and location (the file's URI).  Output: file_id, record_index (0 for the
    header), fields (array of the record's values, '' for a quoted empty field, null for an unquoted one
    or a missing one) and field_count.  A listed file that cannot be read stops the job.  The files'
    text is read to count quotes and again to cut it into records, which `keep` writes and reads back.
    """
    files = files.select("file_id", F.regexp_replace("location", "^file:/+", "file:/").alias("location"))
    locations = [r["location"] for r in files.select("location").collect()]
    if not locations:
        return spark.createDataFrame(
            [], "file_id bigint, record_index bigint, fields array<string>, field_count int")
    lines = with_open_quotes(read_lines(spark, locations)).sortWithinPartitions("location", "block", "line")
    parts = keep(lines.select("location", "block", "inside", "value").mapInArrow(
        join_lines, "location string, block bigint, number bigint, value string, begun boolean, ended boolean"))
    before = Window.partitionBy("location").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    firsts = parts.groupBy("location", "block").agg(F.count_if("begun").alias("n")) \
        .select("location", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    records = join_blocks(parts).join(firsts, ["location", "block"]).join(files, "location").select(
        "file_id", (F.col("first") + F.col("number")).alias("record_index"), F.regexp_replace("value", "\r$", "").alias("value"))
    width = widest_header(records)
    parsed = records.withColumn("row", F.from_csv("value", F.lit(_schema(width).simpleString()), {
        "quote": '"', "escape": '"', "multiLine": "true", "nullValue": _NO_NULL_TOKEN, "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": _CORRUPT}))
    return computed_once(parsed.select("file_id", "record_index", "row.*")).select(
        "file_id", "record_index", F.array(*[f"_c{i}" for i in range(width)]).alias("fields"),
        _field_count(width).cast("int").alias("field_count"))


def widest_header(records: DataFrame) -> int:
    """Fields of the widest first record, at least as many as the feed has columns."""
    unquoted = F.regexp_replace("value", _QUOTED, "")
    fields = F.length(unquoted) - F.length(F.replace(unquoted, F.lit(","), F.lit(""))) + 1
    return max(len(spec.FEED_COLUMNS), records.where("record_index = 0").agg(F.max(fields)).first()[0] or 0)


def headers(records: DataFrame) -> DataFrame:
    """One row per file: its header names, in file order, and their count."""
    first = records.where(F.col("record_index") == 0)
    return first.select("file_id",
                        F.slice("fields", 1, F.col("field_count")).alias("header"),
                        F.col("field_count").alias("header_size"))


def header_check(records: DataFrame, files: DataFrame,
                 required: Sequence[str] = spec.REQUIRED_COLUMNS) -> DataFrame:
    """Per file: required names missing from the header, over-long records, ok.

    Names match exactly, so a lower-case header name counts as missing.
    """
    heads = headers(records)
    overlong = (records.join(heads, "file_id")
                .where((F.col("record_index") > 0) & (F.col("field_count") > F.col("header_size")))
                .groupBy("file_id").agg(F.count(F.lit(1)).alias("overlong_records")))
    wanted = F.array(*[F.lit(c) for c in sorted(required)])
    checked = (files.select("file_id").join(heads, "file_id", "left")
               .withColumn("missing", F.array_sort(F.array_except(
                   wanted, F.coalesce(F.col("header"), F.array().cast("array<string>")))))
               .join(overlong, "file_id", "left")
               .withColumn("overlong_records", F.coalesce("overlong_records", F.lit(0)).cast("bigint")))
    return checked.select(
        "file_id", "missing", "overlong_records",
        ((F.size("missing") == 0) & (F.col("overlong_records") == 0)).alias("ok"))


def bind_by_name(records: DataFrame, columns: Sequence[str] = spec.FEED_COLUMNS) -> DataFrame:
    """Data records with each named column taken from its header position.

    Empty fields become null; a record short of fields gets nulls for the
    missing ones; a name the header lacks gives null.
    """
    heads = headers(records).select("file_id", "header")
    data = records.where(F.col("record_index") > 0).join(heads, "file_id")

    def value(name: str) -> Column:
        pos = F.array_position(F.col("header"), F.lit(name))
        v = F.when(pos > 0, F.element_at(F.col("fields"), pos.cast("int")))
        return F.when(v != "", v).alias(name)

    return data.select("file_id", F.col("record_index").alias("record_no"),
                       *[value(c) for c in columns])


def csv_scan(records: DataFrame, checks: DataFrame) -> DataFrame:
    """Records of the files that pass the header check, bound by header name."""
    ok = checks.where("ok").select("file_id")
    return bind_by_name(records.join(ok, "file_id", "left_semi"))
