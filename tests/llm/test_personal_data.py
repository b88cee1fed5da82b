"""Personal data against plain rules in Python.  All addresses, cards and phone numbers are made up for the tests."""

from __future__ import annotations

import hashlib
import re

import pytest

from salesmart.llm import personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Clashing names on purpose: the operator uses these itself.
SCHEMA = "doc_id long, text string, spans string, found long, kind int"


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def proven(text: str) -> list[str]:
    out = []
    for kind, pattern in PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match[0])
            if (kind == "email" or kind == "ip" and max(map(int, match[0].split("."))) <= 255
                    or kind == "card" and 13 <= len(digits) <= 19 and passes_luhn(digits)
                    or kind == "phone" and 9 <= len(digits) <= 15):
                out.append(f"{kind}:{match.start()}:{match.end()}")
    return out


ODD = [
    None, "", "no data here", "😀 é a@b.co_x@y.zz@q.w, x@y", "1.2.3.4.5.6.7.8 300.1.2.3 0001.2.3.4 1.2.3", "+1 (2) 3456789- +12345678 +1+2",
    "4111 1111 1111 1111 4111-1111-1111-1112", "4111111111111111" * 2, "7" * 40_000 + " a." * 9_000 + "a@b" + ".c" * 9_000,
    "9 9 x " * 3_000 + "ä q@r.st " * 2_000, "." * 30_000 + "%" * 30_000,
]


@pytest.fixture(scope="module")
def texts():
    made = [f"Write to user{k}@host{k % 7}.example.org or call +1 (20{k % 10}) 555-01{k % 90 + 10}, order {k * 37} of 2024-01-{k % 28 + 1:02d}."
            for k in range(150)]
    made += [f"Card {k:04d} 1111 2222 {c:04d} paid" for k in range(400) for c in (3,) if passes_luhn(f"{k:04d}11112222{c:04d}")]
    return dict(enumerate([*ODD, *made]))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, t, "x", 1, 2) for k, t in texts.items()]
    return spark.createDataFrame([*rows, rows[20], (None, "a@b.cd", None, None, None)], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def model(docs):
    return personal_data.fit_span_model(docs)


def test_proven_spans_equal_the_plain_rules(docs, texts, model):
    rows = personal_data.summary(personal_data.find_personal_data(docs, model=model)).collect()
    assert len(rows) == len(texts) + 2
    for row in rows:
        spans = proven(texts.get(row.doc_id, "a@b.cd") or "")
        assert [row[f"n_{kind}"] for kind in PATTERNS] == [sum(s.startswith(kind) for s in spans) for kind in PATTERNS]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert set(spans) <= set(row.spans.split(",")) or not spans and row.spans is not None


def test_trees_add_what_looks_like_personal_data_and_leave_the_rest(spark, model):
    number = "4929 1111 2222 3334"
    assert not passes_luhn(number.replace(" ", ""))
    new = spark.createDataFrame([(1, f"Card {number} paid"), (2, "order 1234 of 2024-01-05, total 12 345 678")], "doc_id long, text string")
    rows = {r.doc_id: r for r in personal_data.summary(personal_data.find_personal_data(new, model=model)).collect()}
    assert rows[1].n_card == 0 and rows[1].spans == "card:5:24"
    assert rows[2].spans == ""


def test_every_text_is_learnt_from(spark):
    """The only text with counter-examples counts, however many others there are."""
    texts = spark.range(600_000).selectExpr(
        "if(id = 31234, 'Totals 999.999.999.999, 888.888.888.888, 777.777.777.777, 666.666.666.666', concat('a', id % 9, '@b.cd')) as text")
    assert personal_data.fit_span_model(texts) is not None


def test_printed_trees_score_as_the_model_does(spark):
    tree = """DecisionTree
  If (feature 1 <= 3.5)
   If (feature 0 <= 0.5)
    Predict: -0.5
   Else (feature 0 > 0.5)
    Predict: 1.0E-4
  Else (feature 1 > 3.5)
   Predict: 2.0"""
    branch = personal_data.as_sql(iter(tree.splitlines()[1:]), ["a", "b"])
    rows = spark.sql(f"select {branch} as s from (select struct(double(a) as a, double(b) as b) as x from values (0, 1), (1, 3), (1, 4) t(a, b))")
    assert [r.s for r in rows.collect()] == [-0.5, 1.0e-4, 2.0]


def test_texts_without_examples_and_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert personal_data.summary(personal_data.find_personal_data(none)).isEmpty()
    row = personal_data.summary(personal_data.find_personal_data(spark.createDataFrame([(1, "plain")], "doc_id long, text string"))).first()
    assert (row.n_email, row.spans, row.base_sha256) == (0, "", hashlib.sha256(b"").hexdigest())
