"""Fingerprints, spelling variants and hard negatives against brute-force versions, on small made-up rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from revcast.llm import fingerprints, hard_negatives, spelling

SCHEMA = "doc_id bigint, text string, mark string, id string, first int"  # the last three clash with names in use


def _lower(text: str | None) -> bytes:
    return (text or "").encode().lower()


def _texts() -> list[str | None]:
    """Made-up texts, some of them near copies of a long one, with nulls, empty and very short ones."""
    draw = random.Random(5)
    words = ["".join(draw.choices("abcdeé", k=draw.randint(2, 7))) for _ in range(400)]
    texts: list[str | None] = [" ".join(draw.choices(words, k=draw.choice([1, 3, 40, 900]))) for _ in range(40)]
    for text in list(texts):
        parts = text.split(" ")
        parts[draw.randrange(len(parts))] = "changed"
        texts += [" \t".join(parts), text.upper()]
    return [*texts, None, None, "", " \n", "one", "ONE", "a" * 3000]


def _components(ids, linked):
    group = {i: i for i in ids}
    pairs = [(a, b) for a in ids for b in ids if a < b and linked(a, b)]
    for _ in ids:
        before = dict(group)
        for a, b in pairs:
            group[a] = group[b] = min(group[a], group[b])
        if group == before:
            return group
    return group


def test_similar_fingerprints(spark):
    rows = [(i * 7 % 1009, t, "x", "x", 1) for i, t in enumerate(_texts())]
    documents = spark.createDataFrame(rows, SCHEMA).repartition(5)

    def simhash(text):
        words = [w.decode() for w in re.findall(rb"[^\x20\x09-\x0D]+", _lower(text))]
        shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))

    marks = {i: simhash(t) for i, t, *_ in rows}
    group = _components(list(marks), lambda a, b: (marks[a] ^ marks[b]).bit_count() <= 4)
    got = fingerprints.similar_fingerprints(documents).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got} == {i: (f"{m:016x}", group[i]) for i, m in marks.items()}
    assert len(set(group.values())) < len(set(marks.values())) - 5


def test_fingerprint_tiles_against_all_pairs():
    draw = np.random.default_rng(3)
    base = draw.integers(0, 1 << 64, 900, np.uint64)
    near = base[:700] ^ (np.uint64(1) << draw.integers(0, 64, 700).astype(np.uint64)) ^ (np.uint64(1) << draw.integers(0, 64, 700).astype(np.uint64))
    marks = np.unique(np.concatenate([base, near, near[:300] ^ np.uint64(0xF)]))
    want = np.arange(len(marks))
    a, b = np.nonzero(np.bitwise_count(marks[:, None] ^ marks[None]) <= 4)
    want = fingerprints.joined(want, a, b)
    left, right = marks[::2].copy(), marks[1::2].copy()
    links = [fingerprints.near_links(x, y, 4) for x, y in ((left, left), (left, right), (right, right))]
    ends = [np.searchsorted(marks, np.concatenate([link[i] for link in links])) for i in (0, 1)]
    assert (fingerprints.joined(np.arange(len(marks)), *ends) == want).all()


def test_fingerprints_of_odd_tables(spark):
    rows = [(None, "one two three"), (3, "ONE  two\tthree"), (3, "one two three"), (None, "quite another text of its own"), (5, None)]
    got = fingerprints.similar_fingerprints(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r.component_id for r in got), key=str) == [3, 3, 3, 5, None]
    assert fingerprints.similar_fingerprints(spark.createDataFrame([], SCHEMA)).count() == 0


def _one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_spelling_variants(spark):
    draw = random.Random(8)
    base = ["".join(draw.choices("abcéß", k=draw.randint(6, 9))) for _ in range(60)]
    texts: list[str | None] = [None, "", "tiny 123", "A" * 3000 + " " + "a" * 2999]
    for word in base:
        at = draw.randrange(len(word))
        for other, times in ((word, draw.choice([5, 30, 200])), (word[:at] + word[at + 1:], 6), (word[:at] + "b" + word[at:], draw.choice([1, 5, 25, 30]))):
            texts += [f"{other.upper() if other.isascii() else other}-{other}"] * (times // 2) + [other] * (times % 2)
    texts += ["A" * 3000 + " " + "a" * 2999] * 5
    texts += ["zyxwvu"] * 5 + ["zyxwvut"] * 30 + ["zyxwvuts"] * 200 + ["zyxwvutsr"] * 1000
    documents = spark.createDataFrame([(t, 1, "x") for t in texts], "text string, n int, word string").repartition(4)
    counts = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]{6,}", _lower(t).decode()))
    words = {w: n for w, n in counts.items() if n >= 5}
    want, forms = {}, {}
    for word, n in words.items():
        near = sorted((-words[w], w) for w in words if _one_edit(word, w))
        if near and -near[0][0] >= 5 * n:
            forms[word] = near[0][1]
        want[word] = (n, len(near), forms.get(word), words[forms[word]] if word in forms else None)
    got = spelling.spelling_variants(documents).collect()
    assert {r.word: (r.n, r.n_near, r.form, r.form_n) for r in got} == want and len(got) == len(want)
    for r in got:
        root = r.word
        while root in forms:
            root = forms[root]
        assert r.root == root
    assert len(forms) > 20 and any(forms[w] in forms for w in forms)
    assert spelling.spelling_variants(documents.limit(0)).count() == 0


def test_reduced_neighbourhoods_are_whole():
    words = ["abcdefgh", "aaaaaa", "ababab", "zzyyxx"]
    for own, word in enumerate(words):
        letters = [w % 3 for w in word.encode("latin-1")]
        around = {tuple(letters)} | {tuple(letters[:i] + letters[i + 1:]) for i in range(len(letters))}
        around |= {tuple(letters[:i] + [s] + letters[i + cut:]) for s in range(3) for cut in (0, 1) for i in range(len(letters) + 1 - cut)}
        found = np.concatenate([marks[places == own] for places, marks in spelling.neighbourhoods(words, 3)])
        assert len(found) == len(set(found.tolist())) == len(around)


@pytest.mark.parametrize("scale", [1, 1e6, 1e12])
def test_packed_scores(scale):
    draw = np.random.default_rng(2)
    rows, anchors = (np.floor(draw.normal(size=(n, 9)) * 200 * scale) for n in (21, 6))
    got = hard_negatives.PackedVectors(rows, anchors).scores(anchors)
    for i, a in enumerate(anchors):
        for j, b in enumerate(rows):
            exact = sum(int(x) * int(y) for x, y in zip(a, b))
            assert got[i, j] == max(hard_negatives.LOWEST, min(hard_negatives.HIGHEST, exact))


def test_hard_negatives(spark):
    draw = np.random.default_rng(4)
    base = draw.normal(size=(30, 6)) / 3
    rows = [(i, (base[i % 30] + draw.normal(size=6) * 0.1).tolist(), int(draw.integers(0, 4)), "x") for i in range(400)]
    rows += [(400 + i, rows[8][1], i % 3, "x") for i in range(40)]  # equal vectors
    odd = [(900, None, 1, "x"), (910, [1.0, None, 1.0, 1.0, 1.0, 1.0], 1, "x"), (920, [float("nan")] * 6, 1, "x"), (930, rows[0][1], None, "x"), (None, rows[0][1], 1, "x"), (940, [1.0, 2.0], 1, "x"), (950, [], 1, "x")]
    frame = spark.createDataFrame([*rows, *odd, rows[5], rows[20]], "vec_id bigint, embedding array<double>, label int, id string").repartition(3)
    whole = {i: [math.floor(256 * x) for x in v] for i, v, *_ in rows}
    label = {i: y for i, _, y, _ in rows}
    want = []
    for a in range(0, 440, 10):
        score = {i: sum(x * y for x, y in zip(whole[a], whole[i])) for i in whole if i != a}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if label[i] == label[a]][:5]:
            hard = [i for i in order if label[i] != label[a] and 80 * score[p] <= 100 * score[i] <= 100 * score[p]]
            want += [(a, p, rank, i, score[p], score[i]) for rank, i in enumerate(hard[:5], 1)]
    got = hard_negatives.hard_negatives(frame, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == sorted(want) and len(want) > 100
    assert hard_negatives.hard_negatives(frame.limit(0), F.col("vec_id") % 10 == 0).count() == 0
