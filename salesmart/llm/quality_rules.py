"""Quality rules on whole texts in Spark expressions alone: plain counts and a likelihood ratio.

The ratio compares how likely a text's hashed words and word pairs are in a trusted part of the
corpus and in all of it, per word, so that long and short texts are held to the same threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.operators.cleaning import computed_once

WHITE_SPACE = " \t\n\x0b\f\r"
SYMBOLS = "[#*$%&|<>]"
BUCKETS = 1 << 14
#: Mean log ratio that a text needs: below it, its words are rare in trusted texts.
LEAST_RATIO = -0.075
#: Added to every bucket's count, so that no ratio rests on a bucket never seen.
PRIOR = 1.0


def words_of(text: Column) -> Column:
    """Runs of characters other than white space; an empty array for an empty or null text."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITE_SPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "[\\x20\\x09-\\x0D]+"))


def lines_of(text: Column) -> Column:
    """Lines with a word."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), "\n"),
                    lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "")


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line of the text."""
    lines = lines_of(text)
    return F.size(lines) - F.size(F.array_distinct(lines))


def with_counts(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Each row as a struct `row`, with its words and the plain counts of its text.

    n_repeat_words are the words covered by three-word windows that the text holds more than once.
    Equal windows are brought together by sorting their hashes, so the work grows little faster than
    the text; texts without a repeat, which are most, are told by their number of distinct windows.
    """
    text = F.col(text_column)
    step = computed_once(docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), words_of(text).alias("words"),
        repeated_lines(text).cast("long").alias("n_dup_lines"),
        (F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))).cast("long").alias("n_symbols")))
    step = computed_once(step.select(
        "*", F.expr("transform(slice(words, 1, greatest(size(words) - 2, 0)), "
                    "(w, i) -> xxhash64(w, get(words, i + 1), get(words, i + 2)))").alias("windows")))
    step = computed_once(step.select("*", F.expr(
        "if(size(array_distinct(windows)) = size(windows), array(), "
        "sort_array(transform(windows, (h, i) -> struct(h as h, i as i))))").alias("sorted")).drop("windows"))
    step = computed_once(step.select("*", F.expr(
        "sort_array(transform(filter(sorted, (e, k) -> e.h <=> get(sorted, k - 1).h or e.h <=> get(sorted, k + 1).h), "
        "e -> e.i))").alias("places")).drop("sorted"))
    return step.select(
        "row", "words", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.coalesce("n_symbols", F.lit(0)).cast("long").alias("n_symbols"), "n_dup_lines",
        F.expr("aggregate(places, struct(0L as n, -3 as last), "
               "(a, p) -> struct(a.n + least(3, p - a.last) as n, p as last), a -> a.n)").alias("n_repeat_words"))


def fails_base_rules(counted: DataFrame) -> Column:
    """Texts of under 50 words, and texts that repeat more than half of their words."""
    return (counted["n_words"] < 50) | (100 * counted["n_repeat_words"] > 50 * counted["n_words"])


def word_buckets() -> Column:
    """Buckets of a text's words, and above them those of its pairs of neighbouring words."""
    return F.expr(f"concat(transform(words, w -> pmod(xxhash64(w), {BUCKETS})), "
                  f"transform(slice(words, 2, greatest(size(words) - 1, 0)), "
                  f"(w, i) -> {BUCKETS} + pmod(xxhash64(get(words, i), w), {BUCKETS})))")


def likelihood_ratios(docs: DataFrame, trusted: Column, text_column: str = "text") -> DataFrame:
    """For each bucket, the log of its share in trusted texts over its share in all: (bucket, ratio).

    trusted is a condition on docs; null counts as false.  Every word of every text is counted.
    """
    words = computed_once(docs.select(words_of(F.col(text_column)).alias("words"),
                                      F.coalesce(trusted, F.lit(False)).cast("long").alias("good")))
    counts = words.select("good", F.explode(word_buckets()).alias("bucket")) \
        .groupBy("bucket").agg(F.count("*").alias("all"), F.sum("good").alias("good"))
    filled = docs.sparkSession.range(2 * BUCKETS).withColumnRenamed("id", "bucket").join(counts, "bucket", "left") \
        .select("bucket", (F.col("bucket") < BUCKETS).alias("single"),
                *[(F.coalesce(c, F.lit(0)) + PRIOR).alias(c) for c in ("all", "good")])
    totals = filled.groupBy("single").agg(F.sum("all").alias("all_sum"), F.sum("good").alias("good_sum"))
    ratio = F.log(F.col("good") / F.col("good_sum")) - F.log(F.col("all") / F.col("all_sum"))
    return filled.join(F.broadcast(totals), "single").select("bucket", ratio.alias("ratio"))


def looks_clean(text: Column) -> Column:
    """A sign of ordinary prose: enough words, varied ones, few symbols, most lines new.

    All but the number of words are shares.  A single symbol or repeated line must not shut a text
    out: its copies would count in the whole corpus alone, and make its own words look untrusted.
    """
    words = words_of(text)
    return ((F.size(words) >= 50)
            & (~text.rlike(SYMBOLS) | (100 * F.regexp_count(text, F.lit(SYMBOLS)) <= F.size(words)))
            & (2 * repeated_lines(text) <= F.size(lines_of(text)))
            & (4 * F.size(F.array_distinct(words)) > F.size(words)))


def apply_rules(docs: DataFrame, trusted: Column | None = None, least_ratio: float = LEAST_RATIO,
                text_column: str = "text") -> DataFrame:
    """Every row as a struct `row` with its counts, base_failed, the mean log ratio and kept.

    A text is kept if it passes the base rules and its mean log ratio is at least least_ratio.
    trusted says which rows form the trusted part, by default those that look clean.  A null text
    counts as one without words, and fails.  An empty table gives an empty result.
    """
    ratios = likelihood_ratios(docs, looks_clean(F.col(text_column)) if trusted is None else trusted, text_column)
    # A fixed number of buckets: small enough to become one constant of the scoring expression.
    table_text = ",".join(f"{r['ratio']:.4f}" for r in ratios.orderBy("bucket").collect())
    lookup = F.split(F.lit(table_text), ",").cast("array<double>")
    counted = with_counts(docs, text_column)
    table = computed_once(counted.select("*", word_buckets().alias("buckets")).drop("words"))
    scored = computed_once(table.select(
        "*", F.aggregate("buckets", F.lit(0.0), lambda total, b: total + F.get(lookup, b.cast("int")))
        .alias("total"))).withColumn("log_ratio", F.try_divide("total", F.size("buckets")))
    return scored.withColumn("base_failed", fails_base_rules(scored)) \
        .withColumn("kept", ~F.col("base_failed") & (F.coalesce("log_ratio", F.lit(0.0)) >= least_ratio)) \
        .drop("buckets", "total")
