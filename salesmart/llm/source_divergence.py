"""How far each source of a language departs in its choice of terms from the language and its other sources.

A term's share in a group is compared with its share elsewhere by the squared difference over the
sum.  Most terms are rare and share their counts with many others, so terms are gathered into cells
of equal counts; the measure is worked out once for each cell, and only cells that reach the top
ranks are opened into terms again.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.shared_folder import SharedFolder
from salesmart.llm.word_hashes import text_slices

#: ASCII letters and every character beyond ASCII, as UTF-8 in lower case.
TERM = re.compile(rb"[a-z\x80-\xff]+")
#: Different terms that a task holds before it sends their counts on.
HELD_TERMS = 400_000
#: Added to every count, so that no share is zero.
PRIOR = 2
#: Shares are whole numbers of parts of this.
SCALE = 1_000_000_000
#: Figures that one step of the comparison of sources holds.
STEP = 1 << 20


def count_terms(docs: DataFrame, text_column: str = "text", lang_column: str = "lang",
                source_column: str = "source") -> DataFrame:
    """Occurrences of every term in each group, and its documents there: (lang, source, term, n, docs).

    Each task adds up its own counts first, so a common term or a large source sends a few rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple[str, str], tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))
        for batch in batches:
            for part in text_slices(batch, "text"):
                for text, *group in zip(*(part.column(c).to_pylist() for c in ("text", "lang", "source"))):
                    terms = TERM.findall(text.encode().lower())
                    n, seen = found[tuple(group)]
                    n.update(terms)
                    seen.update(set(terms))
                if sum(len(n) for n, _ in found.values()) > HELD_TERMS:
                    yield from rows(found)
                    found.clear()
        yield from rows(found)

    def rows(found) -> Iterator[pa.RecordBatch]:
        for (lang, source), (n, seen) in found.items():
            terms = list(n)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(terms), pa.string()), pa.array([source] * len(terms), pa.string()),
                 pa.array(terms, pa.binary()).cast(pa.string()), pa.array([n[t] for t in terms], pa.int64()),
                 pa.array([seen[t] for t in terms], pa.int64())], names=["lang", "source", "term", "n", "docs"])

    texts = docs.select(*[F.coalesce(docs[c].cast("string"), F.lit("")).alias(name)
                          for c, name in ((text_column, "text"), (lang_column, "lang"), (source_column, "source"))])
    return texts.mapInArrow(run, "lang string, source string, term string, n bigint, docs bigint") \
        .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def share(count: str, total: str, terms: str) -> str:
    """SQL for a term's smoothed share of a group's occurrences: a whole number from 1, exact for any count."""
    return f"1 + (cast({count} + {PRIOR} as decimal(20,0)) * {SCALE}) div ({total} + {PRIOR} * {terms})"


def kept_terms(docs: DataFrame, least_docs: int, *columns: str) -> DataFrame:
    """Counts of the terms that stand in least_docs documents of a language or more: (lang, source, term, n, lang_n)."""
    same_term = Window.partitionBy("lang", "term")
    return count_terms(docs, *columns).select(
        "lang", "source", "term", "n", F.sum("n").over(same_term).alias("lang_n"), F.sum("docs").over(same_term).alias("docs")) \
        .where(F.col("docs") >= least_docs).drop("docs")


def group_totals(groups: DataFrame, kept: DataFrame) -> DataFrame:
    """Each group with its occurrences, those of its language, and the language's number of terms.

    place numbers the sources of a language from 0 in order of their names.
    """
    langs = kept.groupBy("lang", "term").agg(F.first("lang_n").alias("n")).groupBy("lang") \
        .agg(F.sum("n").alias("lang_total"), F.count("*").alias("terms"))
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    return groups.join(totals, ["lang", "source"], "left").join(langs, "lang", "left").select(
        "lang", "source", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("total", "lang_total", "terms")],
        (F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1).alias("place"))


def leading_terms(kept: DataFrame, totals: DataFrame, top: int) -> DataFrame:
    """Per group, the terms it uses more than its language does, up to rank `top`: (lang, source, item, value, rank).

    Terms with equal counts in group and language form a cell and have one value.  Values are ranked
    with the number of terms above them; only cells of values that begin within the top are opened.
    """
    group = ["lang", "source"]
    cells = kept.groupBy(*group, "n", "lang_n").agg(F.count("*").alias("size")).join(totals, group) \
        .withColumns({"p": F.expr(share("n", "total", "terms")), "q": F.expr(share("lang_n", "lang_total", "terms"))}) \
        .where("p > q").select(*group, "n", "lang_n", "size", F.expr("(p - q) * (p - q) div (p + q)").alias("value"))
    falling = Window.partitionBy(*group).orderBy(F.desc("value"))
    # Each value has a term at least, so no value past the first `top` can matter.
    values = cells.groupBy(*group, "value").agg(F.sum("size").alias("size")) \
        .withColumn("place", F.row_number().over(falling)).where(F.col("place") <= top) \
        .withColumn("above", F.coalesce(F.sum("size").over(falling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))) \
        .where(F.col("above") < top).select(*group, "value")
    opened = kept.join(cells.join(values, [*group, "value"]).drop("size"), [*group, "n", "lang_n"])
    return opened.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(F.desc("value"), "term"))) \
        .where(F.col("rank") <= top).select(*group, F.col("term").alias("item"), "value", "rank")


def source_pairs(kept: DataFrame, totals: DataFrame) -> DataFrame:
    """Per group, its divergence from every other source of the language over all terms, ranked.

    Terms with equal shares in every source form a cell.  A cell's row holds one share for each source
    of the language; since all pairs of these sources are the result, that row is never the larger part.
    """
    floors = totals.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct(
        "place", F.expr(f"if(terms = 0, 1, {share('0', 'total', 'greatest(terms, 1)')})").alias("share")))).alias("floors"))
    shares = kept.join(totals, ["lang", "source"]).select(
        "lang", "term", F.struct("place", F.expr(share("n", "total", "terms")).alias("share")).alias("entry"))
    cells = shares.groupBy("lang", "term").agg(F.sort_array(F.collect_list("entry")).alias("entries")) \
        .groupBy("lang", "entries").agg(F.count("*").alias("size")).join(floors, "lang") \
        .select("lang", "size", F.col("floors.share").alias("floors"), F.col("entries.place").alias("places"),
                F.col("entries.share").alias("shares"))
    sums = cells.mapInArrow(add_up_pairs, "lang string, a int, b int, value bigint") \
        .groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    both = sums.union(sums.select("lang", "b", "a", "value"))
    other = totals.select("lang", F.col("source").alias("item"), F.col("place").alias("b"))
    pairs = totals.select("lang", "source", F.col("place").alias("a")).join(other, "lang").where("a != b") \
        .join(both, ["lang", "a", "b"], "left")
    falling = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return pairs.withColumn("value", F.coalesce("value", F.lit(0))) \
        .select("lang", "source", "item", "value", F.row_number().over(falling).alias("rank"))


def add_up_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Divergence of each pair of sources over a task's cells: (lang, a, b, value) with a < b."""
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = np.array(batch.column("lang").to_pylist(), dtype=object)
        for lang in set(langs.tolist()):
            rows = batch.filter(pa.array(langs == lang))
            floors = np.array(rows.column("floors")[0].as_py(), dtype=np.int64)
            total = sums.setdefault(lang, np.zeros((len(floors), len(floors)), dtype=np.int64))
            step = max(1, STEP // len(floors))
            for start in range(0, rows.num_rows, step):
                part = rows.slice(start, step)
                shares = np.tile(floors, (part.num_rows, 1))
                counts = np.diff(part.column("places").offsets.to_numpy())
                shares[np.repeat(np.arange(part.num_rows), counts), part.column("places").flatten().to_numpy()] = \
                    part.column("shares").flatten().to_numpy()
                size = part.column("size").to_numpy()
                for a in range(len(floors) - 1):
                    p, q = shares[:, a : a + 1], shares[:, a + 1 :]
                    total[a, a + 1 :] += size @ ((p - q) ** 2 // (p + q))
    for lang, total in sums.items():
        a, b = np.triu_indices(len(total), 1)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(a), pa.string()), pa.array(a.astype(np.int32)), pa.array(b.astype(np.int32)), pa.array(total[a, b])],
            names=["lang", "a", "b", "value"])


def audit_sources(docs: DataFrame, least_docs: int = 10, top: int = 10, text_column: str = "text",
                  lang_column: str = "lang", source_column: str = "source") -> DataFrame:
    """How each source departs from its language: (lang, source, part, item, value, rank).

    Rows of part `pair` name every other source of the language, furthest first; those of part `term`
    the terms that set the source apart, up to rank `top`.  Ties go in UTF-8 order.  A term counts if it
    stands in least_docs documents of its language.  Null texts, languages and sources count as empty
    strings, repeated rows as further documents, other columns are ignored.  A source without terms is
    compared by its smoothed shares; a language without terms has pairs of value 0.  An empty table
    gives an empty result.
    """
    shared = SharedFolder(docs.sparkSession, "sources")
    kept = shared.keep(kept_terms(docs, least_docs, text_column, lang_column, source_column))
    groups = docs.select(*[F.coalesce(docs[c].cast("string"), F.lit("")).alias(name)
                           for c, name in ((lang_column, "lang"), (source_column, "source"))]).distinct()
    totals = shared.keep(group_totals(groups, kept))
    pairs = source_pairs(kept, totals).withColumn("part", F.lit("pair"))
    return pairs.unionByName(leading_terms(kept, totals, top).withColumn("part", F.lit("term"))) \
        .select("lang", "source", "part", "item", "value", "rank")
