"""Ranked search, vector codes and language identification on small rows made up here."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from sitepulse.llm import language_id, ranked_search, vector_codes

# The extra columns carry names that the operators use themselves.
DOCUMENTS = "doc_id long, text string, lang string, source string, n long, term string, query int, sketch string"
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
A_TO_Z = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return TERM.findall((text or "").translate(A_TO_Z))


@pytest.fixture(scope="module")
def texts():
    """Made-up prose with copies, ties, marks, one very long text and odd rows."""
    rng = random.Random(3)
    vocabulary = ["".join(rng.choice("abcdÉé5") for _ in range(rng.randint(1, 6))) for _ in range(400)]
    prose = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 150))) for _ in range(60)]
    return [None, "", " \n-!", "one-word", "ONE_word", *prose, prose[3], prose[3], prose[7].upper(),
            "spam " * 400, ", ".join(rng.choices(vocabulary, k=60_000)), "日本語 text\x7fdone"]


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i * 7 % 101, t, None, "s", 1, "t", 2, "k") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS).repartition(5)


def ranked(rows, items, top=10):
    counts = [(i, Counter(terms(t))) for i, t in rows]
    counts = [(i, c, sum(c.values())) for i, c in counts if c]
    total, length = len(counts), sum(n for *_, n in counts)
    holders = Counter(t for _, c, _ in counts for t in c)
    out = []
    for item, text in items:
        scores = []
        for doc_id, c, n in counts:
            m = 10 + 90 * n * total // length
            weigh = {t: math.floor(1000 * math.log((2 * total + 2) / (2 * holders[t] + 1))) for t in set(terms(text))}
            score = sum(w * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t, w in weigh.items())
            scores += [(-score, doc_id)] if score > 0 else []
        out += [(item, k, doc_id, -s) for k, (s, doc_id) in enumerate(sorted(scores)[:top], 1)]
    return sorted(out)


def test_search_equals_brute_force(spark, documents, texts):
    items = [(i, texts[5 + i][:200]) for i in range(25)] + [(30, None), (31, "!"), (32, "unseen"), (33, "spam ONE one 日本語")]
    frame = spark.createDataFrame([(*i, 1) for i in items], "item_id int, text string, doc_id int")
    found = ranked_search.search(documents, frame)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    rows = [(i * 7 % 101, t) for i, t in enumerate(texts)]
    assert sorted(map(tuple, found.collect())) == ranked(rows, items)


def test_search_in_several_passes(spark, documents, monkeypatch):
    items = spark.createDataFrame([(i, f"one word {i} spam") for i in range(9)], "item_id long, text string")
    whole = sorted(map(tuple, ranked_search.search(documents, items).collect()))
    monkeypatch.setattr(ranked_search, "TERMS_A_PASS", 8)
    assert sorted(map(tuple, ranked_search.search(documents, items).collect())) == whole


def test_search_with_repeated_and_empty_rows(spark, documents):
    pair = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "zz"), (2, "a")], "doc_id long, text string")
    items = spark.createDataFrame([("x", "a"), ("x", "b"), ("x", "a"), (None, "zz")], "item_id string, text string")
    # The document without doc_id counts in the statistics only.
    assert [tuple(r)[:3] for r in ranked_search.search(pair, items).orderBy("rank").collect()] == [
        ("x", 1, 1), ("x", 2, 1), ("x", 3, 2)]
    assert ranked_search.search(pair.limit(0), items).count() == 0
    assert ranked_search.search(documents, items.limit(0)).count() == 0


def coded(rows):
    """Vector codes from plain comparisons of all points with all entries."""
    rows = [r for r in rows if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])]
    width = -(-max(len(v) for _, v, _ in rows) // 8)
    whole = np.array([[math.floor(4096 * x) for x in v] + [0] * (8 * width - len(v)) for _, v, _ in rows])
    whole = whole.reshape(len(rows), 8, width)
    first = sorted(range(len(rows)), key=lambda i: (rows[i][0], whole[i].tolist()))[:16]
    books = whole[first].transpose(1, 0, 2).copy()

    def nearest():
        return np.stack([((whole[:, p, None] - books[p]) ** 2).sum(2).argmin(1) for p in range(8)], 1)

    for _ in range(6):
        own = nearest()
        for p in range(8):
            for e in set(own[:, p].tolist()):
                books[p, e] = whole[own[:, p] == e, p].sum(0) // (own[:, p] == e).sum()
    own = nearest()
    errors = sum(((whole[:, p] - books[p][own[:, p]]) ** 2).sum(1) for p in range(8)).tolist()
    by_label = Counter()
    for (_, _, label), error in zip(rows, errors, strict=True):
        by_label[label] += error
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return sorted((r[0], bytes(c).hex(), e, by_label[r[2]], digest)
                  for r, c, e in zip(rows, own.astype(np.uint8), errors, strict=True))


@pytest.mark.parametrize("case", ["clusters", "copies", "few"])
def test_vector_codes_equal_brute_force(spark, case):
    random_ = np.random.default_rng(8)
    centres = random_.normal(size=(12, 24))
    rows = [(i, (centres[i % 12] + random_.normal(size=24) * 0.2).tolist(), i % 4 or None) for i in range(700)]
    if case == "copies":  # one vector holds most rows, and many distances tie
        rows = [(i, [float(i % 3)] * 24 if i % 5 else v, label) for i, v, label in rows]
    if case == "few":
        rows = rows[:5] + [(3, rows[3][1], 1), (90, [1.0], 1)]
    odd = [(900, None, 1), (901, [None] * 24, 1), (902, [float("nan")] * 24, 1), (903, [float("inf")] * 24, 1)]
    frame = spark.createDataFrame([(*r, "x", 0) for r in rows + odd],
                                  "vec_id long, embedding array<double>, label int, code string, error int")
    assert sorted(map(tuple, vector_codes.compress(frame.repartition(3)).collect())) == coded(rows)


def test_vector_codes_of_no_vectors(spark):
    empty = spark.createDataFrame([(1, None, 1)], "vec_id long, embedding array<float>, label int")
    assert vector_codes.compress(empty).count() == 0


def test_anchor_tree_holds_every_point_once():
    points = np.random.default_rng(1).integers(-900, 900, (2000, 5))
    tree, order = vector_codes.grow(points)
    assert sorted(order.tolist()) == list(range(2000)) and (tree.points == points[order]).all()
    for i in range(len(tree.first)):
        own = tree.points[tree.first[i]:tree.last[i]]
        assert (own.sum(0) == tree.sums[i]).all()
        assert np.sqrt(((own - tree.centres[i]) ** 2).sum(1)).max() <= tree.radii[i] + 1e-6


@pytest.fixture(scope="module")
def spoken():
    """Made-up texts of two languages with different syllables, and odd rows."""
    rng = random.Random(4)
    syllables = {"aa": ["ka", "ro", "mi", "ta", "no"], "bb": ["sch", "ung", "ter", "ein", "ück"]}

    def text(lang, n):
        return " ".join("".join(rng.choices(syllables[lang], k=rng.randint(1, 4))) for _ in range(n)).capitalize()

    rows = [(i, text(lang := "ab"[i % 2] * 2, rng.randint(3, 120)), lang) for i in range(300)]
    return rows + [(300, None, "aa"), (301, "", "aa"), (302, "12 345 !?", "bb"), (303, text("aa", 20_000), "aa"),
                   (304, text("bb", 30).upper(), None), (304, "é", None)]


def test_languages_of_held_out_texts(spark, spoken):
    frame = spark.createDataFrame([(*r, "s", 0.5) for r in spoken], "doc_id long, text string, lang string, lettered string, score double")
    found = language_id.identify(frame, F.col("doc_id") % 5 != 0)
    assert found.columns == ["doc_id", "lang_pred", "score"]
    rows = found.collect()
    assert len(rows) == len(spoken) and all(0 <= r["score"] <= 1 for r in rows)
    got = {r["doc_id"]: r["lang_pred"] for r in rows}
    held_out = [(i, lang) for i, _, lang in spoken[:300] if i % 5 == 0]
    assert sum(got[i] == lang for i, lang in held_out) >= 0.97 * len(held_out)
    assert [got[i] for i in (300, 301, 302, 303)] == ["und", "und", "und", "aa"]


def test_languages_without_anything_to_learn(spark):
    frame = spark.createDataFrame([(1, "some text", None), (2, None, "en")], "doc_id long, text string, lang string")
    rows = language_id.identify(frame, F.lit(True)).collect()
    assert {(r["lang_pred"], r["score"]) for r in rows} == {("und", 0.0)}
    assert language_id.identify(frame.limit(0), F.lit(True)).count() == 0
