"""Cleaning of raw feed lines into typed, valid order lines.

The rules run in a fixed order and a line is charged to the first one it
fails: bad_date, null_critical, fractional_integer, bad_number,
out_of_range, duplicate.  All rules but the last are row-local, so they are
computed in one narrow projection (`tag_lines`); only keep-first needs a
shuffle on the order-line key.

Landing copies (the same file_id and line_no landed twice) agree in every
column, so they get the same tag.  Row outputs drop them with a
deduplication on (file_id, line_no); counts use distinct line counts, and
keep-first picks one of them as the kept line.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart import spec
from salesmart.functions.parsing import exact_number, is_fraction, is_negative, parse_date, whole_number
from salesmart.functions.text import null_if_marker

LINE_ID = ["file_id", "line_no"]
RAW_PREFIX = "raw_"


def null_markers(df: DataFrame, columns: Iterable[str] = spec.FEED_COLUMNS,
                 markers: Iterable[str] = spec.NULL_MARKERS) -> DataFrame:
    """Replace exact missing-value markers by null in the given columns."""
    markers = list(markers)
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: null_if_marker(F.col(c), markers) for c in present})


def missing_columns(df: DataFrame, required: Iterable[str] = spec.REQUIRED_COLUMNS) -> list[str]:
    """Required names absent from the frame, matched exactly (case-sensitive)."""
    have = set(df.columns)
    return sorted(c for c in required if c not in have)


def select_required(df: DataFrame, renames: Mapping[str, str] = spec.RENAMES,
                    keep: Sequence[str] = ()) -> DataFrame:
    """Keep the required feed columns under their table names.

    `keep` lists extra columns (such as file_id) carried in front.  Raises
    ValueError naming every missing required column.
    """
    missing = missing_columns(df, renames)
    if missing:
        raise ValueError(f"feed lacks required columns: {', '.join(missing)}")
    return df.select(*[F.col(c) for c in keep],
                     *[F.col(src).alias(dst) for src, dst in renames.items()])


def fill_defaults(df: DataFrame, defaults: Mapping[str, str] = spec.DEFAULTS) -> DataFrame:
    """Fill nulls of the optional text columns with their fixed defaults."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


def numeric_status(df: DataFrame) -> Column:
    """'fractional_integer', 'bad_number' or 'ok' over the five numbers of a line.

    Expects the marks `_fraction_<column>` added by `tag_lines`.
    """
    fractional = F.lit(False)
    bad = F.lit(False)
    for col in spec.WHOLE_NUMBER_COLUMNS:
        fractional = fractional | F.col(f"_fraction_{col}")
        bad = bad | F.col(col).isNull()
    for col in spec.MONEY_COLUMNS:
        bad = bad | F.col(col).isNull()
    return (F.when(fractional, F.lit("fractional_integer"))
            .when(bad, F.lit("bad_number"))
            .otherwise(F.lit("ok")))


def tag_lines(feed: DataFrame, renames: Mapping[str, str] = spec.RENAMES,
              defaults: Mapping[str, str] = spec.DEFAULTS,
              markers: Iterable[str] = spec.NULL_MARKERS,
              date_layouts: list[str] = spec.DATE_LAYOUTS,
              carry: Sequence[str] = ()) -> DataFrame:
    """Apply every row-local rule to raw feed lines in one projection.

    Input: file_id, line_no, received_at and the required feed headers as
    text.  Output, per input row: the line id, received_at, the raw text as
    raw_<HEADER>, the cleaned values under table names (order_date,
    defaults filled, exact numbers), numeric_status and `reason`, the first
    row-local rule the line fails (null when it passes all of them).
    `carry` names extra input columns passed through unchanged, such as an
    order of the caller's own for keep-first.
    """
    missing = missing_columns(feed, renames)
    if missing:
        raise ValueError(f"feed lacks required columns: {', '.join(missing)}")
    markers = list(markers)
    raw = feed.select(*LINE_ID, "received_at", *carry,
                      *[F.col(h).alias(RAW_PREFIX + h) for h in renames])
    marked = {dst: null_if_marker(F.col(RAW_PREFIX + src), markers) for src, dst in renames.items()}
    # Each step is fixed before the next one, which keeps the code that Spark generates for it small: the
    # JVM interprets a method of more than 8000 bytes, and all steps in one would be longer.
    step1 = raw.withColumns({
        "order_date_text": marked["order_date"],
        **{c: marked[c] for c in spec.CRITICAL_COLUMNS},
        **{c: marked[c] for c in defaults},
    })
    step1 = computed_once(step1.withColumn("order_date", parse_date(F.col("order_date_text"), date_layouts)))
    critical_null = F.lit(False)
    for c in spec.CRITICAL_COLUMNS:
        critical_null = critical_null | F.col(c).isNull()
    step2 = computed_once(step1.withColumns({
        "_critical_null": critical_null,
        **{f"_x_{c}": exact_number(F.col(c)) for c in spec.WHOLE_NUMBER_COLUMNS + spec.MONEY_COLUMNS},
        **{c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()},
    }))
    step3 = computed_once(step2.withColumns({
        **{f"_fraction_{c}": is_fraction(F.col(c)) for c in spec.WHOLE_NUMBER_COLUMNS},
        "_below_zero": is_negative(F.col("unit_price")) | is_negative(F.col("total_amount")),
    }))
    step4 = step3.withColumns({
        **{c: whole_number(F.col(f"_x_{c}"), F.col(c), F.col(f"_fraction_{c}")) for c in spec.WHOLE_NUMBER_COLUMNS},
        **{c: F.col(f"_x_{c}") for c in spec.MONEY_COLUMNS},
    })
    step4 = step4.withColumn("numeric_status", numeric_status(step4))
    in_range = (F.col("quantity") > 0) & ~F.col("_below_zero")
    reason = (F.when(F.col("order_date").isNull(), F.lit("bad_date"))
              .when(F.col("_critical_null"), F.lit("null_critical"))
              .when(F.col("numeric_status") != "ok", F.col("numeric_status"))
              .when(~in_range, F.lit("out_of_range")))
    tagged = step4.withColumn("reason", reason).drop(
        "_critical_null", "_below_zero", *[f"_x_{c}" for c in spec.WHOLE_NUMBER_COLUMNS + spec.MONEY_COLUMNS],
        *[f"_fraction_{c}" for c in spec.WHOLE_NUMBER_COLUMNS])
    return computed_once(tagged)


def computed_once(df: DataFrame) -> DataFrame:
    """Fix the frame's columns as computed values for the operators above.

    Spark pushes a filter below the projections it reads and substitutes
    the column definitions into it, so a filter on `reason` would re-run
    every parse inside the predicate, once per reference.  Passing the row
    through a one-element inline (a generator) keeps filters above it: each
    value is computed once per line, in the same generated code.
    """
    cols = df.columns
    return df.select(F.inline(F.array(F.struct(*cols)))).toDF(*cols)


def keep_first(df: DataFrame, keys: Sequence[str] = spec.KEY,
               order: Sequence[str] = spec.FEED_ORDER) -> DataFrame:
    """One row per key: the first by `order`.

    Written as row_number() == 1 so Spark plans a partial group limit before
    the shuffle: every map task forwards at most one row per key, which keeps
    a key holding a large share of the rows from flooding one reducer.
    """
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_last() for c in order])
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def distinct_lines(df: DataFrame) -> DataFrame:
    """Drop landing copies: one row per (file_id, line_no)."""
    return df.dropDuplicates(LINE_ID)


def distinct_stored_lines(df: DataFrame) -> DataFrame:
    """distinct_lines for wide lines that are read from files: lines without copies are not shuffled.

    Copies are rare, so they are found by their ids first.  If there are more than BROADCAST_COPIES
    of them, all lines are shuffled.
    """
    copied = materialize(df.groupBy(*LINE_ID).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select(*LINE_ID))
    if copied.count() > BROADCAST_COPIES:
        return distinct_lines(df)
    copied = F.broadcast(copied)
    return df.join(copied, LINE_ID, "left_anti").unionByName(distinct_lines(df.join(copied, LINE_ID, "left_semi")))


# Two numbers for each copied line: some 200 MB at most.
BROADCAST_COPIES = 4_000_000


def pick_rows(df: DataFrame, chosen: DataFrame, number: str, keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows of `df` whose number is in `chosen`, without a shuffle of `df`.

    Numbers are unique and come from monotonically_increasing_id, stored with the rows.  The chosen
    ones become bitmaps, one bit for each row of `df`, which `keep` writes.  They are broadcast up to
    BROADCAST_BITMAPS; beyond, Spark joins them as it sees fit.
    """
    bitmaps = keep(chosen.groupBy(F.bitmap_bucket_number(number).alias("_bucket"))
                   .agg(F.bitmap_construct_agg(F.bitmap_bit_position(number)).alias("_bits")))
    if bitmaps.count() <= BROADCAST_BITMAPS:
        bitmaps = F.broadcast(bitmaps)
    place = F.bitmap_bit_position(number)
    byte = F.conv(F.hex(F.substring("_bits", (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return (df.withColumn("_bucket", F.bitmap_bucket_number(number)).join(bitmaps, "_bucket")
            .where(F.getbit(byte, (place % 8).cast("int")) == 1).select(*df.columns))


# Bitmaps of 4 KB for 32,768 rows each: 128 MB stand for a billion rows.
BROADCAST_BITMAPS = 32768

CLEAN_COLUMNS = [
    "file_id", "line_no", "received_at", "order_number", "order_line_number", "order_date",
    "status", "product_code", "product_line", "customer_name", "country",
    "quantity", "unit_price", "total_amount", "deal_size",
]


def clean(tagged: DataFrame, keys: Sequence[str] = spec.KEY,
          order: Sequence[str] = spec.FEED_ORDER, columns: Sequence[str] = CLEAN_COLUMNS) -> DataFrame:
    """Valid lines reduced to the first per key: the cleaned batch."""
    valid = tagged.where(F.col("reason").isNull())
    return keep_first(valid, keys, order).select(*columns)


def clean_whole_lines(tagged: DataFrame) -> DataFrame:
    """The cleaned batch like clean(), for callers that need most columns of it.

    The valid lines are written once with a number each.  Keep-first then sorts and shuffles keys and
    numbers alone, so its memory and traffic do not depend on the width of a line.
    """
    valid = materialize(tagged.where(F.col("reason").isNull())
                        .select(*CLEAN_COLUMNS, F.monotonically_increasing_id().alias("_row")))
    first = keep_first(valid.select(*spec.FEED_ORDER, *spec.KEY, "_row"))
    return pick_rows(valid, first.select("_row"), "_row", materialize).select(*CLEAN_COLUMNS)


def clean_feed(feed: DataFrame) -> DataFrame:
    """The whole cleaner over raw feed lines, as one batch."""
    return clean(tag_lines(feed))


class Stages:
    """Tables that one run writes for its own use and deletes when it is done."""

    def __init__(self, spark: SparkSession) -> None:
        from salesmart.session import new_work_dir

        self.spark = spark
        self.root = new_work_dir(spark, "stages")
        self.count = 0

    def keep(self, df: DataFrame) -> DataFrame:
        self.count += 1
        path = f"{self.root}/{self.count}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def delete(self) -> None:
        """Delete what keep() wrote; frames that read it can no longer be used."""
        jvm = self.spark.sparkContext._jvm
        folder = jvm.org.apache.hadoop.fs.Path(self.root)
        folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def materialize(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Write the frame once as Parquet under the checkpoint folder and read it back.

    Used where several branches consume the same rows (the tagged lines, a
    load's new rows): one write is cheaper than repeating the work for each
    branch, and it cuts the lineage, so a lost executor re-reads files
    instead of re-running the parse.  A plain write is a single job,
    whereas an RDD checkpoint computes the plan twice.
    """
    from salesmart.session import new_work_dir

    path = new_work_dir(df.sparkSession, "stage")
    (df.select(*columns) if columns else df).write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


TAGGED_COLUMNS = CLEAN_COLUMNS + ["reason"]
