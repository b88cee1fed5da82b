"""Gate, narrowing and insert-only load of cleaned lines into the stored table.

A cleaned batch keeps wide types (bigint keys, decimal(38,18) money).  The
gate checks it against the stored table's rules before anything is
written; the narrowing turns it into the stored types; the insert-only
append adds the keys the table does not hold yet, with generated ids and a
load time.  Stored rows are never rewritten.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart import spec
from salesmart.functions.text import rtrim_spaces
from salesmart.operators.cleaning import Stages, materialize
from salesmart.sources.stored_table import read_stored, write_load


def _too_long(c: str, limit: int) -> Column:
    # A value longer only by trailing spaces is cut on store, not refused.
    return F.coalesce(F.length(rtrim_spaces(F.col(c))) > limit, F.lit(False))


def _money_too_wide(c: str) -> Column:
    return F.coalesce(F.abs(F.round(F.col(c), 2)) >= spec.MONEY_LIMIT, F.lit(False))


def _int_out_of_range(c: str) -> Column:
    return F.coalesce(~F.col(c).between(spec.INT32_MIN, spec.INT32_MAX), F.lit(False))


# Row-level rules, in reporting order; key_unique is judged over the batch.
ROW_RULES = {
    "order_number_width": lambda: _int_out_of_range("order_number"),
    "order_line_number_width": lambda: _int_out_of_range("order_line_number"),
    "quantity_width": lambda: F.coalesce(F.col("quantity") > spec.INT32_MAX, F.lit(False)),
    "unit_price_width": lambda: _money_too_wide("unit_price"),
    "total_amount_width": lambda: _money_too_wide("total_amount"),
}
LENGTH_RULES = {
    "status_length": ("status", 50),
    "product_code_length": ("product_code", 50),
    "product_line_length": ("product_line", 100),
    "country_length": ("country", 100),
    "customer_name_length": ("customer_name", 255),
    "deal_size_length": ("deal_size", 20),
}
RULE_NAMES = list(ROW_RULES) + ["key_unique"] + list(LENGTH_RULES)


def row_violations(df: DataFrame) -> dict[str, Column]:
    """Boolean column per row-level rule: true where the line breaks it."""
    out = {name: rule() for name, rule in ROW_RULES.items()}
    out.update({name: _too_long(c, limit) for name, (c, limit) in LENGTH_RULES.items()})
    return out


def breaks_any_rule(df: DataFrame) -> Column:
    """True where the line breaks at least one row-level rule."""
    flags = list(row_violations(df).values())
    out = flags[0]
    for f in flags[1:]:
        out = out | f
    return out


def constraint_violations(batch: DataFrame, keys: Sequence[str] = spec.KEY) -> DataFrame:
    """One row per rule, all always present: lines of the batch breaking it.

    One aggregate pass; key_unique counts lines beyond the first per key.
    """
    flags = row_violations(batch)
    counts = batch.agg(
        *[F.count_if(flag).alias(name) for name, flag in flags.items()],
        (F.count(F.lit(1)) - F.count_distinct(*keys)).alias("key_unique"),
    )
    pairs = ", ".join(f"'{name}', cast(`{name}` as bigint)" for name in RULE_NAMES)
    return counts.select(F.expr(f"stack({len(RULE_NAMES)}, {pairs}) as (rule, violations)"))


def assert_batch_passes(violations: DataFrame) -> None:
    """Raise before writing when any rule has a violation (one small row set)."""
    bad = [(r["rule"], r["violations"]) for r in violations.where("violations > 0").collect()]
    if bad:
        detail = ", ".join(f"{rule}={n}" for rule, n in bad)
        raise ValueError(f"batch breaks the table rules: {detail}")


def narrow(batch: DataFrame) -> DataFrame:
    """Stored types: int keys and quantity, money rounded to cents, text cut.

    Meant for lines that break no rule; text over its limit by trailing
    spaces alone is cut to the limit, every other value is unchanged.
    """
    cols = {c: F.col(c).cast("int") for c in spec.WHOLE_NUMBER_COLUMNS}
    cols.update({c: F.round(F.col(c), 2).cast("decimal(10,2)") for c in spec.MONEY_COLUMNS})
    for name, (c, limit) in LENGTH_RULES.items():
        cols[c] = F.when(F.length(F.col(c)) > limit, F.substring(F.col(c), 1, limit)).otherwise(F.col(c))
    return batch.withColumns(cols)


def passing_lines(batch: DataFrame) -> DataFrame:
    """Lines of the batch that break no row-level rule."""
    return batch.where(~breaks_any_rule(batch))


def new_rows(batch: DataFrame, existing: DataFrame, keys: Sequence[str] = spec.KEY,
             batch_keys: DataFrame | None = None) -> DataFrame:
    """Lines whose key the table does not hold, matched against every stored key.

    The table is first reduced to the keys the batch mentions with a left
    semi-join, so the table's key column is scanned but not shuffled when
    the batch's key set is small enough to broadcast; the anti-join then
    runs between two batch-sized sides.
    """
    keys = list(keys)
    if batch_keys is None:
        batch_keys = batch.select(*keys)
    batch_keys = batch_keys.select(*[F.col(k).cast("bigint").alias(k) for k in keys]).distinct()
    stored = existing.select(*[F.col(k).cast("bigint").alias(k) for k in keys])
    known = stored.join(batch_keys, keys, "left_semi")
    return batch.join(known, keys, "left_anti")


def load_time(at: dt.datetime | None = None) -> dt.datetime:
    """The load's single timestamp: the caller's, or now in UTC, without zone."""
    at = at or dt.datetime.now(dt.timezone.utc)
    if at.tzinfo is not None:
        at = at.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return at


def with_surrogate_id(df: DataFrame, after: int, order: Sequence[str]) -> DataFrame:
    """Unique ids above `after` that grow in `order`, with gaps.

    A global sort range-partitions the rows; monotonically_increasing_id is
    then increasing across the ordered partitions.  No single-partition
    window is needed, so this scales with the data.
    """
    ordered = df.orderBy(*[F.col(c).asc_nulls_last() for c in order])
    return ordered.withColumn("id", F.lit(after + 1) + F.monotonically_increasing_id())


def with_created_at(df: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    """One load timestamp for every row of the load."""
    return df.withColumn("created_at", F.lit(load_time(at)).cast("timestamp_ntz"))


def max_id(table: DataFrame) -> int:
    """Largest stored id, or 0 for an empty table."""
    value = table.agg(F.max("id")).first()[0]
    return int(value or 0)


def ordinal(df: DataFrame, order: Sequence[str], name: str = "ordinal",
            keep: Callable[[DataFrame], DataFrame] = materialize) -> DataFrame:
    """Dense ordinal 1..n in `order`, computed without moving all rows to one task.

    The frame is sorted (range-partitioned), checkpointed so both passes see
    the same partitions, counted per partition, and each row gets its
    partition's offset plus its position.  The offset table has one row per
    partition, a bound that does not grow with the data.  `keep` writes the
    sorted frame and reads it back.
    """
    ordered = (df.orderBy(*[F.col(c).asc_nulls_last() for c in order])
               .withColumn("_part", F.spark_partition_id())
               .withColumn("_mono", F.monotonically_increasing_id()))
    ordered = keep(ordered)
    per_part = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    joined = ordered.join(F.broadcast(offsets.select("_part", "_offset", "_first")), "_part")
    return (joined.withColumn(name, F.col("_offset") + (F.col("_mono") - F.col("_first")) + 1)
            .drop("_part", "_mono", "_first", "_offset"))


def idempotent_append(spark: SparkSession, batch: DataFrame, path: str,
                      at: dt.datetime | None = None, keys: Sequence[str] = spec.KEY,
                      order: Sequence[str] = spec.FEED_ORDER, gate: bool = True) -> dict[str, int]:
    """Insert the batch's unseen keys into the table at `path`.

    `batch` holds the load columns in stored types plus the `order` columns.
    With `gate`, the batch is checked against the table rules first and one
    violation fails the whole batch before anything is written.  Returns
    batch_rows, inserted, skipped and table_rows.  A replay inserts nothing,
    because every key it carries is then stored.
    """
    existing = read_stored(spark, path)
    after = max_id(existing)
    stages = Stages(spark)
    try:
        # One evaluation of the batch: the count and the write see the same rows.
        batch = stages.keep(batch)
        if gate:
            assert_batch_passes(constraint_violations(batch, keys))
        batch_rows = batch.count()
        fresh = new_rows(batch, existing, keys)
        rows = with_created_at(with_surrogate_id(fresh, after, order), at)
        inserted = write_load(rows, path)
    finally:
        stages.delete()
    table_rows = read_stored(spark, path).count()
    return {"batch_rows": batch_rows, "inserted": inserted,
            "skipped": batch_rows - inserted, "table_rows": table_rows}
