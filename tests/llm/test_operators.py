"""The corpus operators against plain versions of what they compute, on small invented texts."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from salesmart.llm import (
    grouped,
    language_model,
    near_copies,
    packing,
    priority_merging,
    quality_model,
    quality_rules,
    rank_synchronous_merging,
    repeated_passages,
    similar_vectors,
    wavelet_files,
)
from salesmart.llm.run_length_index import RunLengthIndex

WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: Clashing names on purpose: the operators use these themselves.
SCHEMA = "doc_id long, text string, row string, id long, score double, kept boolean, twin long, words string"
BYTE_LEVEL, WORD_ENDS = "byte_bpe_50k.json", "word_bpe_49k.json"


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def invented_texts() -> list[str | None]:
    """Made-up prose with near-copies, shared passages, odd spacing, special strings and empty texts."""
    pick = random.Random(5)
    words = ["".join(pick.choices("abdefgilmnorstuéß", k=pick.randint(1, 9))) for _ in range(300)]
    texts = [" ".join(pick.choices(words, k=pick.choice([1, 2, 40, 200]))) for _ in range(40)]
    shared = " ".join(pick.choices(words, k=60))
    texts += [f"{texts[k][:80]} {shared} {texts[k + 1][:90]}" for k in range(6)]
    for k in (2, 3, 4):
        own = texts[k].split(" ")
        texts += [" ".join([*own[:at], "changed", *own[at + 1 :]]) for at in range(0, len(own), 30)]
    return [*texts, texts[0], None, "", " ", "One Two", "two  spaces\n \n and\tTABS ", "<|endoftext|> it's <|startoftext|>x",
            "abc " * 300, "ΑΣ ΟΔΟΣ İ 日本語 １２³ 😀", "THE!! " * 60, "line with words\n" * 30 + "end *** $$$"]


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(invented_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(k, t, "x", 1, 0.5, True, 7, "w") for k, t in texts.items()], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def odd(spark, docs):
    """No rows; and rows that repeat, lack an id, or share an id with another text."""
    more = spark.createDataFrame([(0, "another text", None, None, None, None, None, None),
                                  (None, "x " * 90, None, None, None, None, None, None),
                                  (None, None, None, None, None, None, None, None)], SCHEMA)
    return [docs.where("false"), docs.union(docs.where("doc_id < 5")).union(more)]


def components(nodes, links):
    parent = {n: n for n in nodes}

    def top(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = top(a), top(b)
        parent[max(a, b)] = min(a, b)
    return {n: top(n) for n in nodes}


def by_id(df, column="doc_id"):
    return {r[column]: r for r in df.collect()}


def test_encoding_equals_the_tokenizers_library(docs, texts):
    library = Tokenizer.from_file(tokenizer(BYTE_LEVEL))
    found = by_id(priority_merging.encode_texts(docs, tokenizer(BYTE_LEVEL)))
    for k, text in texts.items():
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert found[k].ids == ids
        assert found[k].decoded == library.decode(ids, skip_special_tokens=False) == (text or "")
    short = by_id(priority_merging.encoding_digests(docs, tokenizer(BYTE_LEVEL)))
    assert all(short[k].ids_sha256 == hashlib.sha256(",".join(map(str, found[k].ids)).encode()).hexdigest() for k in texts)


def test_token_counts_equal_the_tokenizers_library(docs, texts):
    library = Tokenizer.from_file(tokenizer(WORD_ENDS))
    found = by_id(rank_synchronous_merging.count_tokens(docs, tokenizer(WORD_ENDS), 100))
    for k, text in texts.items():
        count = len(library.encode(text or "", add_special_tokens=False).ids)
        assert (found[k].n_bytes, found[k].n_tokens, found[k].over_limit) == (len((text or "").encode()), count, count > 100)


def test_near_copies_equal_all_pairs(docs, texts):
    sets = {}
    for k, text in texts.items():
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[k] = set(zip(words, words[1:], words[2:])) if len(words) > 2 else {tuple(words)} - {()}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and
             100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    assert len(links) > 10
    wanted = components(sets, links)
    found = by_id(near_copies.near_copy_groups(docs, percent=85, size=3))
    assert {k: (r.n_shingles, r.component_id, r.kept) for k, r in found.items()} == \
        {k: (len(sets[k]), wanted[k], wanted[k] == k) for k in sets}


def test_near_copies_go_by_row_when_ids_repeat(spark):
    pick = random.Random(7)
    a, b, c = (" ".join("".join(pick.choices("abdefgil", k=6)) for _ in range(60)) for _ in range(3))
    rows = spark.createDataFrame([(1, a), (2, f"{a} more"), (2, b), (3, c), (3, c), (None, a)], "doc_id long, text string")
    left = [tuple(r) for r in corpus_pipeline.one_of_each_group(spark, rows, "").collect()]
    assert Counter(left) == Counter([(1, a), (2, b), (3, c), (None, a)])


def test_large_clusters_are_compared_across_blocks(docs, monkeypatch):
    whole = by_id(near_copies.near_copy_groups(docs, percent=85, size=3))
    monkeypatch.setattr(near_copies, "BLOCK_SHINGLES", 300)
    assert by_id(near_copies.near_copy_groups(docs, percent=85, size=3)) == whole


def test_similar_vectors_equal_all_pairs(spark):
    random_ = np.random.default_rng(3)
    vectors = random_.normal(size=(60, 16))
    near = np.concatenate([vectors[:20] + random_.normal(0, 0.05, (20, 16)) for _ in range(3)])
    given = [*np.concatenate((vectors, near, vectors[:2])).tolist(), None, [], [0.0] * 16, [math.nan] * 16, [math.inf] * 16, [1.0, None], [1.0, 2.0]]
    found = by_id(similar_vectors.similar_vector_groups(
        spark.createDataFrame(list(enumerate(given)), "vec_id long, embedding array<double>")), "vec_id")
    unit = np.concatenate((vectors, near, vectors[:2]))
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = np.triu(unit @ unit.T >= 0.9, 1)
    wanted = components(range(len(given)), zip(*map(np.ndarray.tolist, np.nonzero(linked))))
    degree = (linked | linked.T).sum(axis=1).tolist() + [0] * 7
    assert {k: (r.n_links, r.component_id) for k, r in found.items()} == {k: (degree[k], wanted[k]) for k in wanted}


def test_a_lookup_in_a_file_reads_one_block_of_each_plane(tmp_path):
    ids = np.random.default_rng(2).integers(0, 50_000, 200_000)
    wavelet_files.write_shard(str(tmp_path / "a.wmx"), np.array([7, -3]), np.array([150_000, 50_000]), ids)
    names, lengths, matrix = wavelet_files.read_shard(str(tmp_path / "a.wmx"))
    assert (names.tolist(), lengths.tolist()) == ([7, -3], [150_000, 50_000])
    read = []

    class Watched:
        """Notes how many bytes of a plane are read."""

        def __init__(self, plane):
            self.plane = plane

        def __getitem__(self, at):
            part = self.plane[at]
            read.append(part.size)
            return part

    matrix.planes = [Watched(p) for p in matrix.planes]
    assert [matrix.access(k) for k in (0, 77_777, 199_999)] == ids[[0, 77_777, 199_999]].tolist()
    assert sum(read) <= 3 * 16 * (wavelet_files.BLOCK // 8 + 1)


def test_wavelet_matrix_answers_like_the_plain_sequence():
    ids = np.random.default_rng(1).integers(0, 40, 3000).astype(np.uint32)
    matrix = wavelet_files.WaveletMatrix.build(ids)
    assert (matrix.decode() == ids).all()
    assert [matrix.access(k) for k in (0, 511, 512, 2999)] == ids[[0, 511, 512, 2999]].tolist()
    for value in (0, 7, 39, 63, 64):
        places = np.flatnonzero(ids == value)
        assert matrix.count(value) == len(places)
        assert matrix.count(value, 100, 2000) == ((places >= 100) & (places < 2000)).sum()
        assert [matrix.select(value, k) for k in range(len(places))] == places.tolist()


def test_stored_tokens_come_back_in_order(docs, texts):
    library = Tokenizer.from_file(tokenizer(WORD_ENDS))
    found, start = by_id(wavelet_files.store_texts(docs, tokenizer(WORD_ENDS), 2)), 0
    for k, text in texts.items():
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert (found[k].start, found[k].n_tokens, found[k].ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_rules_count_like_a_plain_scan(docs, texts):
    for r in quality_rules.apply_rules(docs).select("row.doc_id", "*").collect():
        text = texts[r.doc_id] or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        windows = list(zip(words, words[1:], words[2:]))
        times = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if times[w] > 1 for j in range(3)}
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (r.base_failed and r.kept)


@pytest.mark.parametrize("odd_part", [" R&D", "\nsame line\nsame line"], ids=["a symbol", "a repeated line"])
def test_a_clean_text_is_kept_however_many_copies_it_has(spark, odd_part):
    pick = random.Random(4)
    words = ["".join(pick.choices("abdefgilmnorst", k=6)) for _ in range(400)]
    others = [" ".join(pick.sample(words[:300], 120)) for _ in range(50)]
    copied = " ".join(pick.sample(words[300:], 100)) + odd_part
    rows = spark.createDataFrame(list(enumerate([*others, *[copied] * 200])), "doc_id long, text string")
    assert quality_rules.apply_rules(rows).where("kept").count() == 250


def test_rules_run_without_python(docs):
    plan = quality_rules.apply_rules(docs)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_language_model_equals_its_formula(docs, texts):
    tokens = {k: [*WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), "</s>"] for k, t in texts.items()}
    learnt = [t for k, t in tokens.items() if zlib.crc32(str(k).encode()) % 10]
    times = Counter(w for t in learnt for w in t)
    total, known = times.total(), len(times)
    pairs = Counter(p for t in learnt for p in zip(["<s>", *t], t))
    heads, after = Counter(w for _, w in pairs), Counter()
    kinds = Counter((a, min(n, 3)) for (a, _), n in pairs.items())
    for (a, _), n in pairs.items():
        after[a] += n

    def discounts(counts):
        n = Counter(counts.values())
        raw = [k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k] if n[k] and n[k + 1] else k / 2 for k in (1, 2, 3)]
        return [0, *[min(max(d, 0), k) for k, d in enumerate(raw, 1)]]

    off, word_off = discounts(pairs), discounts(heads)
    spare = sum(word_off[min(n, 3)] for n in heads.values()) / len(pairs)

    def single(w):
        return max(heads[w] - word_off[min(heads[w], 3)], 0) / len(pairs) + spare / (known + 1)

    def chance(a, w):
        if not after[a]:
            return single(w)
        n = pairs[a, w]
        return (max(n - off[min(n, 3)], 0) + sum(off[k] * kinds[a, k] for k in (1, 2, 3)) * single(w)) / after[a]

    assert abs(sum(chance(learnt[0][0], w) for w in [*times, "never seen"]) - 1) < 1e-9
    for k, r in by_id(language_model.train_and_score(docs, quality_model.held_out(F.col("doc_id"), 10))).items():
        own = tokens[k]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(times[w] > 0 for w in own), total)
        assert r.base_score == pytest.approx(sum(math.log10((times[w] + 0.1) / (total + 0.1 * (known + 1))) for w in own))
        assert r.score == pytest.approx(sum(math.log10(chance(a, w)) for a, w in zip(["<s>", *own], own)))


def test_repeats_equal_a_plain_search(docs, texts):
    found, seen = by_id(repeated_passages.digests(repeated_passages.remove_repeats(docs))), set()
    total = 0
    for k, text in texts.items():
        data = (text or "").encode()
        gone = np.zeros(len(data), dtype=bool)
        for at in range(len(data) - 99):
            if data[at : at + 100] in seen:
                gone[at : at + 100] = True
            seen.add(data[at : at + 100])
        left = np.frombuffer(data, np.uint8)[~gone].tobytes()
        runs = int((np.diff(np.append(0, gone.astype(int))) == 1).sum())
        assert found[k][1:] == (len(data), int(gone.sum()), runs, hashlib.sha256(left).hexdigest())
        total += gone.sum()
    assert total > 1000


def test_long_passages_are_removed_whole(spark):
    pick = random.Random(6)
    passage, *others = ["".join(pick.choices("abcdefghij ", k=3000)) for _ in range(4)]
    rows = [f"{k}{other}<{passage}>{k}" for k, other in enumerate(others)]
    found = by_id(repeated_passages.remove_repeats(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string"), 1000)
                  .select("row.doc_id", "n_removed", "n_spans"))
    assert [found[k][1:] for k in range(3)] == [(0, 0), (3002, 1), (3002, 1)]


def test_more_text_is_dealt_into_more_buckets(docs, texts, monkeypatch):
    few = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    assert grouped.bucket_count(docs) == grouped.bucket_count(docs.where("false")) == few
    whole = by_id(repeated_passages.digests(repeated_passages.remove_repeats(docs)))
    monkeypatch.setattr(grouped, "BUCKET_BYTES", 1000)
    assert grouped.bucket_count(docs) == -(-sum(len((t or "").encode()) for t in texts.values()) // 1000) > few
    assert by_id(repeated_passages.digests(repeated_passages.remove_repeats(docs))) == whole


def test_crowded_passages_are_dealt_out_by_window(docs, monkeypatch):
    whole = by_id(repeated_passages.digests(repeated_passages.remove_repeats(docs)))
    for name, value in {"CROWD": 3, "SHARE": 1.0, "COMMON": 2}.items():
        monkeypatch.setattr(repeated_passages, name, value)
    assert len(repeated_passages.crowded_anchors(docs.select("text"), 100)) > 10
    assert by_id(repeated_passages.digests(repeated_passages.remove_repeats(docs))) == whole


def test_a_run_is_settled_only_by_an_earlier_one():
    seen = {}
    runs = [(7, 5), (7, 4), (7, 9), (8, 1)]
    content, ids = (np.array(c) for c in zip(*runs * 40))
    starts = np.arange(len(ids))
    first = repeated_passages.settled(content, (ids, starts), seen)
    assert np.flatnonzero(~first).tolist() == [1, 3]
    again = repeated_passages.settled(content, (ids + 1, starts), seen)
    assert again.all()
    ahead = repeated_passages.settled(content, (ids - 1, starts), seen)
    assert np.flatnonzero(~ahead).tolist() == [1, 3]


def test_index_finds_matches_inside_texts_only():
    found = RunLengthIndex([b"xabcdefghij", b"abcdefghijy", b"cdefghij"], 8).long_matches()
    assert np.flatnonzero(found).tolist() == [12, 13, 14, 24]


def test_packing_is_gapless_and_tight(docs, texts):
    library = Tokenizer.from_file(tokenizer(BYTE_LEVEL))
    pieces = packing.pack_texts(docs, tokenizer(BYTE_LEVEL), 0, 256).orderBy("sequence_id", "offset").collect()
    ids = {k: [*library.encode(t or "", add_special_tokens=False).ids, 0] for k, t in texts.items()}
    assert sum(p.length for p in pieces) == sum(map(len, ids.values()))
    ends: dict[int, int] = {}
    for p in pieces:
        assert p.offset == ends.get(p.sequence_id, 0)
        ends[p.sequence_id] = p.offset + p.length
        assert zlib.crc32(np.array(ids[p.doc_id][p.start : p.start + p.length], "<u4").tobytes()) == p.ids_crc32
    assert max(ends.values()) <= 256
    assert len(ends) <= 1.05 * sum(ends.values()) / 256 + 1


def test_exact_complements_are_used_up_first():
    plan = packing.plan_packing({7: 2, 5: 1, 3: 3, 2: 2, 1: 2}, 10)
    assert sum(times for _, times in plan) == 4
    used = Counter()
    for lengths, times in plan:
        assert sum(lengths) <= 10
        for x in lengths:
            used[x] += times
    assert used == {7: 2, 5: 1, 3: 3, 2: 2, 1: 2}


def test_quality_model_tells_junk_from_prose(spark):
    pick = random.Random(2)
    rows = [(k, " ".join(pick.choices(["the", "river", "runs", "slowly", "past", "old", "mills,", "and", "on."], k=80)) if k % 2
             else " ".join(pick.choices(["BUY", "$$$", "###", "now!!", "***"], k=80)), k % 2) for k in range(300)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    held = quality_model.held_out(F.col("doc_id"), 5)
    model = quality_model.fit_quality_model(table, table.select("doc_id", "quality").where(~held))
    tested = quality_model.score_quality(table.where(held), model).select("row.quality", "score").collect()
    assert len(tested) > 30 and all((r.score >= 0.3) == (r.quality == 1) for r in tested)


@pytest.mark.parametrize("run", [
    lambda d: priority_merging.encoding_digests(d, tokenizer(BYTE_LEVEL)),
    lambda d: near_copies.near_copy_groups(d),
    lambda d: rank_synchronous_merging.count_tokens(d, tokenizer(WORD_ENDS), 9),
    lambda d: quality_rules.apply_rules(d),
    lambda d: language_model.train_and_score(d, quality_model.held_out(F.col("doc_id"), 10)),
    lambda d: repeated_passages.remove_repeats(d),
    lambda d: quality_model.score_quality(d, quality_model.fit_quality_model(d, d.select("doc_id", F.lit(1).alias("quality")))),
], ids=["encode", "near copies", "count", "rules", "model", "repeats", "quality"])
def test_odd_rows_keep_their_place(run, odd):
    for rows in odd:
        assert run(rows).count() == rows.count()


def test_odd_rows_are_packed_and_stored(odd):
    for rows in odd:
        pieces = packing.pack_texts(rows, tokenizer(BYTE_LEVEL)).collect()
        assert sum(p.piece == 0 for p in pieces) == rows.count()
        stored = wavelet_files.store_texts(rows, tokenizer(WORD_ENDS), 2)
        assert [stored.where(f"doc_id is {x} null").count() for x in ("", "not")] == \
            [rows.where(f"doc_id is {x} null").count() for x in ("", "not")]
