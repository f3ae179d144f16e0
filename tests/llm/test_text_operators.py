"""Text operators against brute-force versions, exact round trips and held-out accuracy, on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from revcast.llm import bpe, exact_dedup, language_id, mixing, ngram_join, permutation_index, personal_data, suffix_dedup, toxicity, url_filter

SCHEMA = "doc_id bigint, text string, source string, lang string, id string, size int"  # the last two clash with names in use


def _texts() -> list[str | None]:
    """Made-up texts with copies, near copies, shared passages, nulls, empty and long ones."""
    draw = random.Random(5)
    words = ["".join(draw.choices("abcdeé", k=draw.randint(2, 7))) for _ in range(400)]
    texts: list[str | None] = [" ".join(draw.choices(words, k=draw.choice([1, 2, 8, 40, 80]))) for _ in range(60)]
    for text in list(texts[:30]):
        parts = text.split(" ")
        parts[draw.randrange(len(parts))] = "changed"
        texts += [" ".join(parts), text.upper(), f"{texts[3]} {text}"]
    return [*texts, None, None, "", "", " \n", "one", "ONE", "a" * 3000, "b " * 5000]


@pytest.fixture(scope="module")
def rows():
    return [(i * 7 % 1009, t, f"s{i % 4}" if i % 9 else None, "en", "x", 1) for i, t in enumerate(_texts())]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def _lower(text: str | None) -> bytes:
    return (text or "").encode().lower()


def test_copies(documents, rows):
    groups: dict[bytes, list[int]] = {}
    for i, text, *_ in rows:
        groups.setdefault(_lower(text), []).append(i)
    for r in exact_dedup.copy_groups(documents).collect():
        text = next(t for i, t, *_ in rows if i == r.doc_id)
        own = groups[_lower(text)]
        assert (r.keep_id, r.group_size, r.kept, r.text_sha256) == (max(own), len(own), r.doc_id == max(own), hashlib.sha256(_lower(text)).hexdigest())


def test_stages_keep_one_row_of_each_text(spark):
    rows = [(5, "Same"), (5, "same"), (None, "no id"), (None, "no id"), (None, "same"), (7, "copy"), (9, "copy"), (7, "clean")]
    left = corpus_pipeline.drop_copies(spark, spark.createDataFrame(rows, "doc_id bigint, text string"), "").collect()
    assert sorted(map(str, map(tuple, left))) == sorted(map(str, [(5, "Same"), (None, "no id"), (9, "copy"), (7, "clean")]))
    long = " ".join(f"word{i}" for i in range(100))
    rows = [(1, long), (2, f"{long} more"), (2, "clean"), (None, f"{long} end"), (None, "other")]
    left = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id bigint, text string"), "").collect()
    assert {tuple(r) for r in left} == {(1, long), (2, "clean"), (None, "other")} and len(left) == 3


def test_cuckoo_index_against_a_dict():
    index, known, draw = exact_dedup.CuckooIndex(2), {}, random.Random(1)
    for step in range(5000):
        digest = hashlib.sha256(str(draw.randrange(900)).encode()).digest()
        assert index.get(digest) == known.get(digest)
        assert index.delete(digest) == known.pop(digest, None)
        if step % 3:
            index.insert(digest, step)
            known[digest] = step
    assert dict(index.items()) == known and index.size == len(known)


@pytest.mark.parametrize("width, least", [(3, (9, 10)), (5, (4, 5))])
def test_near_duplicates(documents, rows, width, least):
    def shingles(text):
        words = re.findall(rb"[^\x20\x09-\x0D]+", _lower(text))
        return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()

    sets = {i: shingles(t) for i, t, *_ in rows}
    group = {i: i for i in sets}
    for _ in range(9):
        for a in sets:
            for b in sets:
                if sets[a] and least[1] * len(sets[a] & sets[b]) >= least[0] * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.near_duplicates(documents, width, least).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in sets}


def test_repeated_strings(documents, rows):
    seen: set[bytes] = set()
    want = {}
    for i, text, *_ in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        strings = [data[k:k + 50] for k in range(len(data) - 49)]
        for k, string in enumerate(strings):
            if string in seen:
                gone[k:k + 50] = True
        seen |= set(strings)
        runs = int((np.diff(np.append(0, gone.astype(int))) == 1).sum())
        want[i] = (len(data), int(gone.sum()), runs, bytes(np.frombuffer(data, np.uint8)[~gone]))
    assert {r[0]: (r[1], r[2], r[3], bytes(r[4])) for r in suffix_dedup.remove_repeats(documents).collect()} == want


def test_anchors_take_as_many_rows_in_any_number_of_tasks(spark):
    # Made-up texts: a long shared passage with a number before it, and one text of its own.
    passage = " ".join(str(n * n) for n in range(200))
    texts = spark.createDataFrame([(i, f"{i} {passage}") for i in range(6)] + [(6, "x" * 60)], "id bigint, text string").repartition(6)
    before, counts = spark.conf.get("spark.sql.shuffle.partitions"), set()
    try:
        for tasks in (1, 16):
            spark.conf.set("spark.sql.shuffle.partitions", tasks)
            counts.add(suffix_dedup.anchor_pairs(texts, 8).count())
            assert sorted(r.id for r in suffix_dedup.shared_anchors(texts, 8).collect()) == list(range(6))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(counts) == 1


def test_mix_meets_targets(documents, rows):
    got = mixing.mix(documents).collect()
    assert sorted(r.doc_id for r in got) == sorted(r[0] for r in rows) and all(r.taken <= 3 * r["size"] for r in got)
    by_target: dict[float, int] = {}
    for r in got:
        by_target[r.target] = by_target.get(r.target, 0) + r.taken
    assert all(abs(taken - target) <= 1 for target, taken in by_target.items())
    assert sum(by_target) == pytest.approx(sum(r["size"] for r in got))
    assert sorted(map(tuple, got)) == sorted(map(tuple, mixing.mix(documents.repartition(3)).collect()))


@pytest.mark.parametrize("sizes", [
    {"a": 10, "b": 1000, "c": 500}, {"a": 1, "b": 2, "c": 4000, "d": 3, "é": 900, None: 70}, {"B": 5, "a": 5, None: 5}, {"a": 0, "b": 9}, {"a": 7},
])
def test_source_targets_by_repeated_sharing(spark, sizes):
    """Share by weight, fix the sources above three times their size at that, and share the rest again until none is above."""
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weight = {name: (5, 2, 1)[i % 3] for i, name in enumerate(names)}
    fixed: dict[str | None, float] = {}
    while True:
        open_ones = [n for n in names if n not in fixed]
        left, total = sum(sizes.values()) - sum(fixed.values()), sum(weight[n] for n in open_ones)
        shares = {n: left * weight[n] / total for n in open_ones}
        above = {n: 3.0 * sizes[n] for n in open_ones if shares[n] > 3 * sizes[n]}
        if not above:
            break
        fixed |= above
    got = mixing.source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size bigint"))
    assert {r.source: r.target for r in got.collect()} == pytest.approx(fixed | shares)


def test_tokens_equal_the_tokenizers_library(spark, documents, rows):
    from tokenizers import Tokenizer

    known = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    odd = [(5000, "<|endoftext|> it's\n\n  ½ 日本語 🎉", None, None, None, None)]
    vocabulary = bpe.Vocabulary.from_file()
    encoded = documents.union(spark.createDataFrame(odd, SCHEMA)).select("text", bpe.encode_text(vocabulary).alias("tokens"))
    for r in encoded.withColumn("back", bpe.decode_tokens(vocabulary)).collect():
        assert r.tokens == known.encode(r.text or "", add_special_tokens=False).ids and r.back == (r.text or "")


def test_neighbours(spark):
    draw = np.random.default_rng(3)
    vectors = draw.normal(size=(1500, 16)).tolist()
    vectors[7:300] = [vectors[7]] * 293
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] * 16]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vectors + odd)], "vec_id bigint, embedding array<double>")
    found: dict[int, list[int]] = {}
    for r in permutation_index.nearest(df, df.where("vec_id % 20 = 0"), k=10).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    table, hits = np.array(vectors), []
    for query, got in found.items():
        scores = (table * table[query]).sum(1)
        scores[query] = -np.inf
        hits.append(len(set(got) & set(np.lexsort((np.arange(1500), -scores))[:10].tolist())) / 10)
    assert len(found) == 75 and np.mean(hits) >= 0.9


def test_urls_and_aliases(spark):
    link = '<html><link rel="canonical" href="http://{}"></html>'
    pages = spark.createDataFrame([
        (1, "http://A.bad.net/x?q#f", None), (2, "http://other.org/1", link.format("a.bad.net/x?q")), (3, "http://third.org/", link.format("other.org/1")),
        (4, "http://bad.net/ok/", None), (5, "http://fourth.org", link.format("bad.net/ok/")), (6, None, None), (7, "bad.net/x", None), (8, "http://notbad.net/", ""),
    ], "page_id int, url string, html string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, [("bad.net/", "block"), ("bad.net/ok/", "allow")]).collect()}
    assert got == {
        1: ("a.bad.net", "/x", "bad.net/", "block"), 2: ("other.org", "/1", None, "block"), 3: ("third.org", "/", None, "block"),
        4: ("bad.net", "/ok/", "bad.net/ok/", "allow"), 5: ("fourth.org", "", None, "allow"), 6: ("", "", None, "allow"), 7: ("", "", None, "allow"), 8: ("notbad.net", "/", None, "allow"),
    }


def test_aliases_without_a_page(spark):
    pages = spark.createDataFrame([
        (1, "http://a.org/1", '<link rel="canonical" href="http://bad.net/x/">'), (2, "http://b.org/p/q?r", '<link rel=canonical href="../s">'),
        (3, "http://b.org/s", '<meta http-equiv="refresh" content="0; url=//bad.net/y">'), (4, "http://c.org/", None), (5, "http://d.org", '<link rel="canonical" href="/e">'),
        (6, "http://f.org/g", '<base href="http://bad.net/"><link rel="canonical" href="h">'), (7, "http://i.org/", None),
    ], "page_id int, url string, html string")
    redirects = spark.createDataFrame([("http://bad.net/old", "http://c.org"), ("http://bad.net/ok/", "http://i.org/j/k"), ("http://i.org/j/k", "./../")], "a string, b string")
    got = {r.page_id: r.verdict for r in url_filter.judge_urls(pages, [("bad.net/", "block"), ("bad.net/ok/", "allow")], redirects, default="none").collect()}
    assert got == {1: "block", 2: "block", 3: "block", 4: "block", 5: "none", 6: "block", 7: "allow"}


def test_personal_data(spark):
    # Made-up personal data: "zorbo" occurs only beside one address and so gives it away.
    texts = [f"word{'abcdefgh'[i]} says zorbo ann@mail.example.com about {'hgfedcba'[i]}thing" for i in range(8)] + [f"says about {i}" for i in range(60)]
    texts += ["ip 10.0.0.255 not 10.0.0.256, card 4111 1111 1111 1111, phone +1 (555) 010-9999", None, "", "9" * 20000, "x" * 20000 + "@"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r.doc_id: r for r in personal_data.find_personal_data(df).collect()}
    assert {texts[0][s.start:s.end] for s in got[0].terms} == {"zorbo"} and [s.kind for s in got[68].entities] == ["ip", "card", "phone"]
    assert not any(got[i].entities or got[i].terms for i in range(69, 73))


def test_terms_of_rare_entities_and_repeated_signatures(spark):
    # Made-up letters: one sender signs all with the same long lines, another wrote twice, a third once.
    texts = [f"{'abcdefgh'[i] * 5} asks{' about' * 15} yours quimby bob@mail.example.com" for i in range(8)]
    texts += [f"says plover eve@mail.example.com about {i}" for i in range(2)] + ["says wibble joe@mail.example.com about"]
    texts += [f"yours says asks about {i}" for i in range(200)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r.doc_id: {texts[r.doc_id][s.start:s.end] for s in r.terms} for r in personal_data.find_personal_data(df).collect()}
    assert {i: t for i, t in got.items() if t} == {i: {"quimby"} for i in range(8)} | {8: {"plover"}, 9: {"plover"}}


def test_terms_far_from_their_entity(spark):
    # Made-up letters: the sender's name stands far from the address, twice, and in some letters only within it.
    texts = [f"quimby asks{' about' * 30} quimby@mail.example.com says{' about' * 30} Quimby{' yours' * i}" for i in range(3)]
    texts += [f"asks{' about' * i} quimby@mail.example.com" for i in range(5)] + [f"yours says asks about {i}" for i in range(200)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r.doc_id: [texts[r.doc_id][s.start:s.end] for s in r.terms] for r in personal_data.find_personal_data(df).collect()}
    assert {i: t for i, t in got.items() if t} == {i: ["quimby", "Quimby"] for i in range(3)}


def test_no_terms_in_random_texts(spark):
    """Words that meet an address by chance, most of them in one text only, disclose nothing; a planted one does."""
    draw = random.Random(5)
    letters = "abcdefghijklmnopqrstuvwxyz"
    vocabulary = ["".join(draw.choices(letters, k=6)) for _ in range(4000)]
    # Made-up addresses: each stands in one to three of the texts.
    texts = [" ".join(draw.choices(vocabulary, k=30)) + (f" {letters[i % 26]}{i % 40}@mail.example.com" if i < 90 else "") for i in range(1500)]
    texts += [f"{draw.choice(vocabulary)} grobnik pat@mail.example.com {draw.choice(vocabulary)}" for _ in range(2)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r.doc_id: {texts[r.doc_id][s.start:s.end] for s in r.terms} for r in personal_data.find_personal_data(df).collect()}
    assert {i: t for i, t in got.items() if t} == {1500: {"grobnik"}, 1501: {"grobnik"}}


def test_nearest_vectors_against_all_scores(spark):
    """Ranks, scores and ties equal a full comparison in a small table, beside vectors of other lengths and unusable ones."""
    draw = random.Random(6)
    vectors = [[float(draw.randint(-3, 3)) for _ in range(7)] + [1.0] for _ in range(200)]
    odd = [None, [], [0.0] * 8, [float("nan")] * 8, [None] * 8, [1.0, 2.0, 3.0]]
    df = spark.createDataFrame(list(enumerate(vectors + odd)), "vec_id bigint, embedding array<double>").withColumn("vector", F.lit(1)).withColumn("block", F.lit(2))
    table, expected = np.array(vectors), []
    for query in range(0, 200, 20):
        scores = table @ table[query]
        order = [int(i) for i in np.lexsort((np.arange(200), -scores)) if i != query][:20]
        expected += [(query, rank, i, float(scores[i])) for rank, i in enumerate(order, 1)]
    assert [tuple(r) for r in permutation_index.nearest(df, df.where("vec_id % 20 = 0")).orderBy("query_id", "rank").collect()] == expected


def test_classifiers_on_held_out_texts(spark):
    draw = random.Random(2)
    alphabets = {"aa": "abcdef", "bb": "defghi", "cc": "ghijkl"}
    made = [(i, lang, i % 2, " ".join(["".join(draw.choices(alphabets[lang], k=5)) for _ in range(30)] + ["vile"] * (i % 2))) for i in range(600) for lang in [draw.choice(list(alphabets))]]
    df = spark.createDataFrame(made, "doc_id int, lang string, toxic int, text string")
    odd = spark.createDataFrame([(-1, None, None, None), (-2, None, None, "123")], df.schema)
    seen, rest = df.where("doc_id < 400"), df.where("doc_id >= 400")
    language, toxic = language_id.fit_languages(seen), toxicity.fit_toxicity(seen.select("doc_id", "text"), seen)
    scored = rest.union(odd).withColumn("found", language_id.predicted_language(language)).withColumn("score", toxicity.toxicity_score(toxic)).collect()
    known = [r for r in scored if r.doc_id >= 0]
    assert np.mean([r.found.lang == r.lang for r in known]) > 0.97 and np.mean([(r.score >= 0.7) == r.toxic for r in known]) > 0.97
    assert all(r.found.lang == "und" and r.score < 0.7 for r in scored if r.doc_id < 0)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    model = toxicity.fit_toxicity(empty, spark.createDataFrame([], "doc_id bigint, toxic int"))
    vectors = spark.createDataFrame([], "vec_id bigint, embedding array<float>")
    results = [
        exact_dedup.copy_groups(empty), ngram_join.near_duplicates(empty), suffix_dedup.remove_repeats(empty), mixing.mix(empty), permutation_index.nearest(vectors, vectors),
        personal_data.find_personal_data(empty), empty.select(toxicity.toxicity_score(model), language_id.predicted_language(language_id.fit_languages(empty))),
        url_filter.judge_urls(spark.createDataFrame([], "page_id int, url string, html string"), []),
    ]
    assert [r.where(F.lit(True)).count() for r in results] == [0] * len(results)


def test_near_duplicates_in_large_groups(spark, monkeypatch):
    """More texts than a block holds: near copies of one text, others that only share their middle, and chains of both."""
    monkeypatch.setattr(ngram_join, "BLOCK_ROWS", 20)
    long = [f"w{i}" for i in range(60)]
    texts = [" ".join([*long[:i], f"x{i % 7}", *long[i + 1:]]) for i in range(0, 60, 2)]
    texts += [" ".join([*long[:50 - i % 9], *(f"y{j}" for j in range(10 + i % 9))]) for i in range(40)]
    texts += [f"left{i % 8} mid b c right{i % 9}" for i in range(150)]
    sets = [{tuple(w[k:k + 3]) for k in range(len(w) - 2)} for w in (t.split() for t in texts)]
    group = list(range(len(texts)))
    for _ in range(9):
        for a, one in enumerate(sets):
            for b, other in enumerate(sets):
                if 5 * len(one & other) >= 4 * len(one | other):
                    group[a] = group[b] = min(group[a], group[b])
    found = ngram_join.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(4), 3, (4, 5))
    assert [r.component_id for r in found.orderBy("doc_id").collect()] == group


def test_near_duplicates_move_only_texts_with_a_candidate(spark, monkeypatch):
    """Beginnings of one text meet at its first words, but their sizes rule a link out for all but the last two."""
    placed, store = [], ngram_join.stored

    def watched(df, name):
        table = store(df, name)
        placed.extend(r.id for r in table.select("id").collect()) if name == "places" else None
        return table

    monkeypatch.setattr(ngram_join, "stored", watched)
    words = [f"w{i}" for i in range(200)]
    texts = [(i, " ".join(words[:n])) for i, n in enumerate((20, 30, 45, 70, 110, 170, 172))]
    found = ngram_join.near_duplicates(spark.createDataFrame(texts, "doc_id bigint, text string"), 3, (4, 5))
    assert [r.component_id for r in found.orderBy("doc_id").collect()] == [0, 1, 2, 3, 4, 5, 5]
    assert set(placed) == {5, 6}
