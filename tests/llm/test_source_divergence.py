"""Divergence of sources against the same measure worked out term by term, on small invented texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from salesmart.llm import source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
#: Clashing names on purpose: the operator uses these itself.
SCHEMA = "text string, lang string, source string, term string, n long, p double"


def plain(rows, least_docs, top):
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = [t.translate(LOWER) for t in TERM.findall(text or "")]
        counts[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    out = []
    for lang, seen in docs.items():
        kept = [t for t, n in seen.items() if n >= least_docs]
        sources = {s: c for (own, s), c in counts.items() if own == lang}

        def shares(count, kept=kept):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 2) // (total + 2 * len(kept)) for t in kept}

        def far(a, b):
            return (a - b) ** 2 // (a + b)

        p = {s: shares(c) for s, c in sources.items()}
        q = shares(sum(sources.values(), Counter()))
        for s, count in sources.items():
            pairs = [(-sum(far(p[s][t], p[o][t]) for t in kept), o.encode()) for o in sources if o != s]
            terms = [(-far(p[s][t], q[t]), t.encode()) for t in kept if count[t] and p[s][t] > q[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out += [(lang, s, part, item.decode(), -value, k + 1) for k, (value, item) in enumerate(found)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(3)
    words = ["".join(pick.choices("abcäößÉ", k=pick.randint(1, 4))) for _ in range(60)]
    made = [(" ".join(pick.choices(words[k % 7 * 5:], k=pick.choice([3, 30, 90]))), pick.choice(["en", "de"]), f"s{k % 7}")
            for k in range(120)]
    return [*made, *made[:5], ("ABC abc, x1y", "en", "S0"), (None, "en", "empty"), ("", None, None), ("one two", "fr", "a"),
            (None, "fr", "b"), ("a b " * 20_000, "de", "s1"), ("𐀀 ﬀ " * 3, "en", "s2"), *[("𐀀 ﬀ", "en", "s3")] * 4]


@pytest.mark.parametrize("least_docs, top", [(4, 10), (2, 3)])
def test_divergence_equals_the_measure_term_by_term(spark, rows, least_docs, top):
    docs = spark.createDataFrame([(*r, "x", 1, 0.5) for r in rows], SCHEMA).repartition(3)
    found = source_divergence.audit_sources(docs, least_docs, top)
    assert sorted(map(tuple, found.collect())) == plain(rows, least_docs, top)


def test_counts_do_not_depend_on_how_much_a_task_holds(spark, rows, monkeypatch):
    docs = spark.createDataFrame([(*r, "x", 1, 0.5) for r in rows], SCHEMA)
    whole = sorted(map(tuple, source_divergence.count_terms(docs).collect()))
    monkeypatch.setattr(source_divergence, "HELD_TERMS", 5)
    assert sorted(map(tuple, source_divergence.count_terms(docs).collect())) == whole


def test_an_empty_table_has_no_sources(spark):
    found = source_divergence.audit_sources(spark.createDataFrame([], SCHEMA))
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"] and found.isEmpty()


def test_shares_are_exact_beyond_64_bits(spark):
    count, total = 3_000_000_000_000, 7_000_000_000_001
    got = spark.range(1).selectExpr(source_divergence.share(f"{count}L", f"{total}L", "5L") + " as p").first().p
    assert got == 1 + 10**9 * (count + 2) // (total + 10) and np.int64(got) == got
