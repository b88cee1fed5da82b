"""Personal data in texts, found by Spark expressions alone: mail and network addresses, cards, phones.

Strict rules find what their format or check sum proves.  Looser generators propose further spans,
among them numbers that only fail a check sum, phone numbers without a country code and spelt-out mail
addresses.  Boosted trees, learnt from what the strict rules prove, score these by format and
surroundings, and a threshold for each kind decides which are personal data too.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.shared_folder import SharedFolder
from salesmart.operators.cleaning import computed_once

KINDS = ["email", "ip", "card", "phone"]


@dataclass(frozen=True)
class Generator:
    """A pattern that proposes spans of one kind in texts that hold `sign`, a cheaper pattern."""

    kind: str
    pattern: str
    sign: str
    strict: bool = True


# Repetitions are possessive where what follows cannot begin inside them: Java then matches them in a
# loop, however long they are.  A run is tried from its beginning, or from the end of the last match.
GENERATORS = [
    Generator("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@"),
    Generator("ip", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"[0-9]\.[0-9]"),
    Generator("card", r"[0-9](?:[\x20-]?+[0-9])++", "[0-9]"),
    Generator("phone", r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]"),
    # A number in groups, as phone numbers are written at home.
    Generator("phone", r"(?<![+0-9A-Za-z])\(?[0-9]{2,5}\)?(?:[\x20./-]{1,2}[0-9]{2,5}){1,4}(?![0-9A-Za-z])",
              r"[0-9][)]?[\x20./-]{1,2}[0-9]", strict=False),
    # "name at host dot org", also with brackets around the two words.
    Generator("email", r"(?i)(?<![a-z0-9._%+-])[a-z0-9._%+-]{1,64}+[\x20\[({]{1,3}at[\x20\])}]{1,3}[a-z0-9-]{1,64}+"
                       r"(?:(?:\.|[\x20\[({]{1,3}dot[\x20\])}]{1,3})[a-z0-9-]{1,64}+){1,5}+",
              r"(?i)[\x20\])}][a-z0-9-]{1,64}(?:\.|[\x20\[({]{1,3}dot[\x20\])}]{1,3})[a-z]", strict=False),
]

#: Words that introduce personal data, in the languages of Western Europe.
CUE = "(?i)(mail|tel|phone|fon|call|fax|mobil|card|karte|tarjeta|carte|visa|konto|contact|ip|host|server)[^a-z]*$"
#: Matches whose starts are added up in one step.
RUN = 512
#: Share of proven spans that candidates of a kind need at or above its threshold.
PRECISION = 0.95

#: What the trees see of a span `c`, as SQL: its format, and the characters around it.
FEATURES = {
    "kind": "c.kind",
    "digits": "c.digits",
    "groups": "regexp_count(c.text, '[0-9]+')",
    "letters": "length(regexp_replace(c.text, '[^A-Za-z]', ''))",
    "dots": "length(regexp_replace(c.text, '[^.]', ''))",
    "slashes": "length(regexp_replace(c.text, '[^/]', ''))",
    "dashes": "length(regexp_replace(c.text, '[^-]', ''))",
    "brackets": "length(regexp_replace(c.text, '[^(]', ''))",
    "glued": "int(c.before rlike '[A-Za-z0-9_\"#=/-]$') + int(c.after rlike '^[A-Za-z0-9_\"#=/-]')",
    "cue": f"int(c.before rlike '{CUE}')",
}

#: Luhn check: from the right, every second digit counts twice, and the digits of all these add up to tens.
LUHN = ("aggregate(transform(filter(split(reverse(c.text), ''), d -> d between '0' and '9'), "
        "(d, i) -> if(i % 2 = 0, int(d), int(d) * 2 - if(d >= '5', 9, 0))), 0, (a, d) -> a + d) % 10 = 0")
#: What makes a strict generator's match personal data beyond doubt.
PROOF = {
    "email": "true",
    "ip": "c.text rlike '^(?:0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])(?:[.]|$)){4}$'",
    "card": f"c.digits between 13 and 19 and {LUHN}",
    "phone": "c.digits between 9 and 15",
}
#: Matches without proof that can still be personal data; others only show the trees what is none.
OPEN = {"email": "true", "ip": "false", "card": "c.digits between 13 and 19", "phone": "c.digits between 7 and 15"}


def by_kind(rules: dict[str, str]) -> str:
    return "case c.kind " + " ".join(f"when {KINDS.index(kind)} then {rule}" for kind, rule in rules.items()) + " end"


def with_spans(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Each row as a struct `row`, with all `spans` that the generators propose.

    A span has its kind, start and end in code points, text, up to 24 characters on both sides (none of
    another match), number of digits, and whether it is proven and whether it is open.  Starts follow from
    the lengths of the matches and of the gaps between; they are added up in runs, so the work grows with
    the text.
    """
    text = F.coalesce(docs[text_column].cast("string"), F.lit(""))
    step = computed_once(docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), text.alias("text")))
    found = [F.when(F.col("text").rlike(g.sign), F.struct(
        F.lit(KINDS.index(g.kind)).alias("kind"), F.lit(g.strict).alias("strict"),
        F.regexp_extract_all("text", F.lit(g.pattern), F.lit(0)).alias("hits"), F.split("text", g.pattern, -1).alias("gaps")))
        for g in GENERATORS]
    step = computed_once(step.select("row", F.filter(F.array(*found), lambda f: F.size(f["hits"]) > 0).alias("found")))
    step = computed_once(step.select("row", F.expr(f"""transform(found, f -> transform(sequence(0, size(f.hits) - 1, {RUN}),
        b -> struct(f.kind as kind, f.strict as strict, slice(f.hits, b + 1, {RUN}) as hits, slice(f.gaps, b + 1, {RUN + 1}) as gaps)))""")
        .alias("found")))
    step = computed_once(step.select("row", F.expr("""transform(found, runs -> transform(runs, r -> struct(r as r, aggregate(
        sequence(0, size(r.hits) - 1), struct(cast(array() as array<int>) as starts, 0 as total),
        (a, i) -> struct(array_append(a.starts, a.total + length(r.gaps[i])) as starts,
                         a.total + length(r.gaps[i]) + length(r.hits[i]) as total)) as own)))""").alias("found")))
    step = computed_once(step.select("row", F.expr("""flatten(transform(found, runs -> transform(runs, (u, k) -> struct(
        u.r as r, u.own.starts as starts, aggregate(slice(runs, 1, k), 0, (a, x) -> a + x.own.total) as first))))""").alias("runs")))
    step = computed_once(step.select("row", F.expr("""flatten(transform(runs, u -> transform(u.starts, (s, i) -> struct(
        u.r.kind as kind, u.r.strict as strict, u.first + s as start, u.first + s + length(u.r.hits[i]) as end, u.r.hits[i] as text,
        right(u.r.gaps[i], 24) as before, left(u.r.gaps[i + 1], 24) as after,
        length(regexp_replace(u.r.hits[i], '[^0-9]', '')) as digits))))""").alias("spans")))
    return computed_once(step.select("row", F.expr(f"""transform(spans, c -> struct(
        c.kind as kind, c.start as start, c.end as end, c.text as text, c.before as before, c.after as after, c.digits as digits,
        c.strict and {by_kind(PROOF)} as proven, {by_kind(OPEN)} as open))""").alias("spans")))


def features() -> str:
    """SQL for the features of a span c, as a struct."""
    return "struct(" + ", ".join(f"double({rule}) as {name}" for name, rule in FEATURES.items()) + ")"


@dataclass(frozen=True)
class SpanModel:
    """SQL for the score of a struct x of features, and the least score that a span of each kind needs."""

    score: str
    least: dict[str, float]


def as_sql(lines: Iterator[str], names: list[str]) -> str:
    """The next branch of a printed decision tree as an expression."""
    words = next(lines).strip().strip("()").replace("(", "").split()
    if words[0] == "Predict:":
        return f"{words[1]}D"
    _, _, number, _, limit = words
    below = as_sql(lines, names)
    next(lines)
    return f"if(x.{names[int(number)]} <= {limit}D, {below}, {as_sql(lines, names)})"


def trees_as_sql(model: GBTClassificationModel) -> str:
    """The weighted sum of all trees, which Spark can work out inside an array of spans."""
    return " + ".join(f"{weight}D * {as_sql(iter(tree.toDebugString.splitlines()[1:]), list(FEATURES))}"
                      for weight, tree in zip(model.treeWeights, model.trees))


def fit_span_model(docs: DataFrame, text_column: str = "text", precision: float = PRECISION) -> SpanModel | None:
    """Learn to tell personal data by format and surroundings; None if the texts have only one class.

    Learns from the spans of all texts; spans with equal features are one example with their number as its
    weight.  Proven spans are the examples; spans without proof are the counter-examples, but for long
    numbers that only fail their check sum: often these are cards with a typing error, so they teach
    nothing.  A third of the spans, chosen by their text, is held
    out to find each kind's threshold: the least score from which on `precision` of them are proven.
    """
    spans = with_spans(docs.select(text_column), text_column).select(F.explode("spans").alias("c")) \
        .where(f"c.proven or not (c.kind = {KINDS.index('card')} and c.open)")
    examples = SharedFolder(docs.sparkSession, "spans").keep(spans.select(
        F.expr("double(c.proven)").alias("label"), F.expr("pmod(xxhash64(c.text), 3) = 0").alias("held_out"),
        F.expr(features()).alias("x")).groupBy("label", "held_out", "x").agg(F.count("*").cast("double").alias("weight")))
    learnt = examples.where("not held_out")
    if len(learnt.select("label").distinct().collect()) < 2:
        return None
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(learnt.select("label", "weight", "x.*"))
    score = trees_as_sql(GBTClassifier(weightCol="weight", maxIter=12, maxDepth=4, stepSize=0.3, seed=7).fit(vectors))
    falling = Window.partitionBy("kind").orderBy(F.desc("score"))
    cuts = examples.where("held_out").select(F.expr("int(x.kind)").alias("kind"), "label", "weight", F.expr(score).alias("score")) \
        .groupBy("kind", "score").agg(F.sum(F.col("label") * F.col("weight")).alias("proven"), F.sum("weight").alias("n")) \
        .select("kind", "score", (F.sum("proven").over(falling) / F.sum("n").over(falling)).alias("precision")) \
        .where(F.col("precision") >= precision).groupBy("kind").agg(F.min("score").alias("least")).collect()
    return SpanModel(score, {KINDS[r["kind"]]: r["least"] for r in cuts})


def find_personal_data(docs: DataFrame, text_column: str = "text", model: SpanModel | None = None) -> DataFrame:
    """Each row as a struct `row`, with its personal data: `proven` and `added` spans (kind, start, end).

    Both are in order of kind and start; starts and ends count code points, an end is exclusive.  Proven
    spans follow the strict rules alone.  Added ones are spans of `model` (learnt from docs by default)
    that reach their kind's threshold; spans of different kinds may overlap.  A null or empty text has
    none.  Repeated rows are judged each for itself, and an empty table gives an empty result.
    """
    model = model or fit_span_model(docs, text_column)
    found = with_spans(docs, text_column)
    place = "struct(c.kind as kind, c.start as start, c.end as end)"
    proven = F.expr(f"sort_array(transform(filter(spans, c -> c.proven), c -> {place}))")
    if model is None or not model.least:
        return found.select("row", proven.alias("proven"), F.filter(proven, lambda _: F.lit(False)).alias("added"))
    scored = computed_once(found.select("row", proven.alias("proven"), F.expr(
        f"transform(filter(spans, c -> c.open and not c.proven), c -> struct({place} as place, {features()} as x))").alias("open")))
    enough = by_kind({kind: repr(least) + "D" for kind, least in model.least.items()}).replace("c.kind", "e.place.kind")
    chosen = f"filter(open, e -> aggregate(array(e.x), 0D, (a, x) -> {model.score}) >= {enough})"
    return scored.select("row", "proven", F.expr(
        f"array_except(sort_array(transform({chosen}, e -> e.place)), proven)").alias("added"))


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def summary(found: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Per text, the number of proven spans of each kind, a digest of them, and all spans."""
    return found.select(
        F.col(f"row.`{id_column}`").alias(id_column),
        *[F.expr(f"size(filter(proven, s -> s.kind = {k}))").cast("long").alias(f"n_{kind}") for k, kind in enumerate(KINDS)],
        F.sha2(listed(F.col("proven")), 256).alias("base_sha256"),
        listed(F.sort_array(F.concat("proven", "added"))).alias("spans"))
