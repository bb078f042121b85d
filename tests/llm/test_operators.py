"""Corpus operators against brute-force versions, on small rows made up here."""

from __future__ import annotations

import hashlib
import itertools
import math
import os
import random
import re
import time
import zlib
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sitepulse import session
from sitepulse.llm import (
    candidates,
    components,
    fingerprints,
    html_text,
    language_model,
    lines,
    mixing,
    near_dedup,
    nearest,
    packing,
    passages,
    quality,
    storage,
    suffixes,
)

# The extra columns carry names that the operators use themselves.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, id string, size string"
WORDS = re.compile("[^\x20\x09-\x0D]+")


def words(text):
    return WORDS.findall((text or "").encode().lower().decode())


@pytest.fixture(scope="module")
def texts():
    """Made-up prose with exact and near copies, odd space, marks and odd rows."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 9))) for _ in range(300)]
    long = [" ".join(rng.choice(vocabulary) for _ in range(rng.randint(60, 200))) for _ in range(12)]
    near = [t.replace(t.split()[30], "Changed", 1) for t in long[:4]]
    return [None, "", "  \n ", "One", "one two", "ONE two", *long, *near, long[0], long[0], "\x1c a b", "x" * 3000,
            long[5] + "\n" + long[6], "The same line here.\nother " + long[7][:200], "the same line here.  \nmore"]


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i * 7 % 101, t, ("en", "de", None)[i % 3], ("a", "b", None)[i % 3], 0, "k", "i", "s") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def by_id(documents):
    return {r["doc_id"]: r["text"] for r in documents.collect()}


def shingles(text):
    w = words(text)
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 70), (70, 90), (5, 5)], "a long, b long")
    found = {r["node"]: r["component"] for r in components.components(links).collect()}
    assert found == {**dict.fromkeys(range(41), 0), 70: 70, 90: 70}


def test_keys_of_items_are_never_broadcast(spark, tmp_path):
    items = spark.range(1000).select("id", F.transform(F.sequence(F.lit(1), F.lit(32)), lambda k: F.col("id") % 500 * k).alias("keys"))
    items.write.parquet(str(tmp_path / "items"))
    shared = candidates._shared_keys(spark.read.parquet(str(tmp_path / "items")))
    assert "BroadcastHashJoin" not in shared._jdf.queryExecution().executedPlan().toString()
    assert shared.count() == 32_000


def test_stored_tables_leave_no_shuffle_files(spark):
    def shuffle_files():
        files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {f for f in files.mkString("\n").split("\n") if "shuffle_" in f}

    before, deadline = shuffle_files(), time.monotonic() + 20
    storage.stored(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count(), "counts")
    while not shuffle_files() <= before and time.monotonic() < deadline:
        time.sleep(0.2)
    assert shuffle_files() <= before


def test_near_duplicates_equal_brute_force(documents, by_id):
    sets = {i: shingles(t) for i, t in by_id.items()}
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = {i: new if g == old else g for i, g in group.items()}
    rows = near_dedup.near_duplicates(documents).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in rows} == {
        i: (len(s), group[i], group[i] == i) for i, s in sets.items()}


def test_packed_tokens_are_the_tokenizers_and_leave_no_gaps(documents, by_id):
    file = vocabulary("word_bpe_49k.json")
    rows = packing.pack(documents, file, capacity=256).toPandas()
    tokenizer = Tokenizer.from_file(file)
    for doc_id, text in by_id.items():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        expected = [(k // 256, k, len(ids[k:k + 256]), zlib.crc32(ids[k:k + 256].tobytes())) for k in range(0, len(ids), 256)]
        own = rows[rows["doc_id"] == doc_id].sort_values("piece")
        assert list(zip(own["piece"], own["start"], own["length"], own["ids_crc32"], strict=True)) == expected
    rows = rows.sort_values(["sequence_id", "offset"])
    sums = rows.groupby("sequence_id")["length"]
    assert (sums.cumsum() - rows["length"] == rows["offset"]).all()
    assert sums.sum().max() <= 256


@pytest.mark.parametrize("lengths", [[1], [64] * 9, [33] * 50, [1, 1, 30, 33, 20, 21, 22], list(range(1, 65)) * 40])
def test_plan_places_every_piece_once(lengths):
    counts = {n: lengths.count(n) for n in set(lengths)}
    used, number = {}, {n: 0 for n in counts}
    for length, first, last, sequence, offset in packing.plan(counts, 64, 8):
        assert first == number[length]
        number[length] = last
        for k in range(last - first):
            used.setdefault(sequence + k, []).append((offset, length))
    assert number == counts
    for pieces in used.values():
        ends = list(itertools.accumulate(n for _, n in sorted(pieces)))
        assert [0, *ends[:-1]] == [at for at, _ in sorted(pieces)]
        assert ends[-1] <= 64
    assert len(used) <= 1.25 * sum(lengths) / 64 + 1 or min(lengths) > 32


def test_mix_meets_its_targets(documents, by_id):
    rows = mixing.mix(documents, cut_last=True).toPandas()
    assert {r.doc_id: r["size"] for _, r in rows.iterrows()} == {i: len(words(t)) for i, t in by_id.items()}
    assert rows.groupby("source", dropna=False)["target"].first().sum() == pytest.approx(rows["size"].sum())
    for _, own in rows.groupby("source", dropna=False):
        assert own["target"].iloc[0] <= 3 * own["size"].sum() + 1e-6
        assert abs(own["taken"].sum() - own["target"].iloc[0]) <= 1
    assert (rows["taken"] <= 3 * rows["size"]).all()


@pytest.mark.parametrize("sizes", [[10] * 400 + [10_000], [0, 3, 7, 40, 900, 2500] * 40 + [20_000, 1]])
def test_mix_passes_over_documents_that_do_not_fit(spark, sizes):
    """Made-up documents, one of them longer than its source's target."""
    rows = [(i, "w " * n, "a") for i, n in enumerate(sizes)] + [(-1 - i, "w " * 50, "b") for i in range(sum(sizes) // 100)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    order = [r[0] for r in documents.where("source = 'a'").orderBy(F.xxhash64("doc_id", F.lit(0))).select("doc_id").collect()]
    mixed = {r["doc_id"]: r for r in mixing.mix(documents, weights=(1, 3)).where("source = 'a'").collect()}
    target = mixed[0]["target"]
    sent, leaves = 0, {i: [] for i in order}
    for i in order * 3:
        if 0 < sizes[i] < 2 * (round(target) - sent):
            sent += sizes[i]
            leaves[i].append(min(sent / target, 1))
    assert {i: r["finish_times"] for i, r in mixed.items()} == {i: pytest.approx(x) for i, x in leaves.items()}
    assert {i: r["taken"] for i, r in mixed.items()} == {i: len(x) * sizes[i] for i, x in leaves.items()}
    assert abs(sent - target) <= 6


def test_targets_share_what_small_sources_cannot_take(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), (None, 1000)], "source string, source_size long")
    targets = {r["source"]: r["target"] for r in mixing.source_targets(sizes).collect()}
    assert targets == pytest.approx({"a": 30.0, "b": 1980 * 2 / 3, None: 1980 / 3})


def without_passages(by_id):
    """The passage report, from a table of all strings of 50 bytes."""
    owner, expected = {}, {}
    for doc_id, text in sorted(by_id.items()):
        data = (text or "").encode()
        gone = np.zeros(len(data) + 1, bool)
        for at in range(len(data) - 49):
            if owner.setdefault(data[at:at + 50], doc_id) < doc_id:
                gone[at:at + 50] = True
        kept = bytes(c for c, g in zip(data, gone, strict=False) if not g)
        runs = int((np.diff(np.concatenate(([0], gone)).astype(int)) == 1).sum())
        expected[doc_id] = (len(data), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest())
    return expected


def test_hashes_of_other_texts_are_rarely_listed(spark):
    """Made-up letters: the two texts have no passage in common."""
    rng = np.random.default_rng(3)
    own, other = (passages._segments(rng.integers(97, 123, 500_000).astype(np.uint8), np.array([0, 500_000]))[2] for _ in range(2))
    table = passages._slots(spark.createDataFrame([(k,) for k in own.view(np.int64).tolist()], "key bigint")).value
    assert passages._listed(table, own).all()
    assert passages._listed(table, other).mean() < 0.002


def test_passages_equal_brute_force(documents, by_id):
    expected = without_passages(by_id)
    assert {r[0]: tuple(r)[1:] for r in passages.passage_report(documents).collect()} == expected
    assert any(e[1] for e in expected.values())


def test_widespread_passage_does_not_fill_one_task(spark, monkeypatch):
    """Made-up letters around one passage that all documents share; some documents are copies."""
    rng = random.Random(8)
    passage, *around = ("".join(rng.choices("abcd ", k=n)) for n in (150, *[70] * 2600))
    by_id = {i: around[i % 1300] + passage + around[i % 1300 + 1300] for i in range(1500)}
    first_owners = passages._first_owners

    def bounded(table):
        _, alike = np.unique(table.column("key").to_numpy(), return_counts=True)
        assert alike.max(initial=0) <= 1000
        return first_owners(table)

    monkeypatch.setattr(passages, "_first_owners", bounded)
    documents = spark.createDataFrame(list(by_id.items()), "doc_id long, text string")
    assert {r[0]: tuple(r)[1:] for r in passages.passage_report(documents).collect()} == without_passages(by_id)


def test_copies_do_not_crowd_a_hash(spark, monkeypatch):
    """Made-up letters: two versions of a text, of which there are many copies."""
    text = "".join(random.Random(9).choices("abcdefgh ", k=300))
    by_id = {i: text[:150] + "XY"[i % 2] + text[151:] for i in range(20)}
    crowded_owners, crowds = passages._crowded_owners, []

    def counted(segments):
        crowds.append(segments.count())
        return crowded_owners(segments)

    monkeypatch.setattr(passages, "CROWD", 5)
    monkeypatch.setattr(passages, "_crowded_owners", counted)
    documents = spark.createDataFrame(list(by_id.items()), "doc_id long, text string")
    assert {r[0]: tuple(r)[1:] for r in passages.passage_report(documents).collect()} == without_passages(by_id)
    assert sum(crowds) == 0


def test_one_table_of_key_members_at_a_time(spark):
    """Made-up items that all share a key and are all alike."""
    items, held = spark.range(50).withColumn("keys", F.array(F.lit(1), F.lit(2)).cast("array<bigint>")), []

    def confirm(pairs, _):
        held.append(len(list(Path(session.checkpoint_root(spark).removeprefix("file:")).glob("sitepulse/members-*"))))
        return pairs

    groups = candidates.linked_groups(items, lambda a, b: F.lit(True), confirm)
    assert {tuple(r) for r in groups.collect()} == {(i, 0) for i in range(50)}
    assert len(held) > 2 and held[1:] == [1] * len(held[1:])


def test_the_text_that_copies_come_from_is_compared_first(spark):
    """Made-up items: 36 copies that are like item 50 only, and each share a key with some others."""
    rows = [(i, [i % 6, 10 + i // 6]) for i in range(36)] + [(50, [*range(6), *range(10, 16)])]
    items, found = spark.createDataFrame(rows, "id long, keys array<long>"), []

    def confirm(pairs, _):
        found.append(pairs.where("a = 50").count())
        return pairs.where("a = 50")

    groups = candidates.linked_groups(items, lambda a, b: F.lit(True), confirm)
    assert {tuple(r) for r in groups.collect()} == {(i, 0) for i in (*range(36), 50)}
    assert found[0] == 36


@pytest.mark.parametrize("bits", [4, 8, 16])
def test_differing_positions(spark, bits):
    rng = random.Random(bits)
    rows = [(rng.getrandbits(64) - 2**63, rng.getrandbits(64) & rng.getrandbits(64) & rng.getrandbits(64) & rng.getrandbits(64))
            for _ in range(200)] + [(0, 0), (0, -1), (0, -2**63), (-1, 2**63 - 1), (5, 4)]
    table = spark.createDataFrame([(a, b if i >= 200 else a ^ b - 2**64 * (b >> 63)) for i, (a, b) in enumerate(rows)], "a long, b long")
    count = candidates.differing(lambda _: F.col("a"), lambda _: F.col("b"), ["x"], bits)
    for a, b, n in table.select("a", "b", count).collect():
        assert n == sum((a ^ b) >> at & (1 << bits) - 1 != 0 for at in range(0, 64, bits))


def test_long_comparisons_are_compiled(spark, tmp_path):
    """Java interprets methods of more than 8000 bytes."""
    spark.createDataFrame([(1, "a b c")], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    storage.read_table(spark, str(tmp_path), "documents")
    assert int(spark.conf.get("spark.sql.codegen.hugeMethodLimit")) <= 8000


def test_first_of_repeated_lines_stays(documents, by_id):
    kept = {r["doc_id"]: r for r in lines.without_repeated_lines(documents).collect()}
    assert kept.keys() == by_id.keys()
    seen = [line.strip().lower() for i in sorted(kept) for line in (kept[i]["text"] or "").split("\n") if line.strip()]
    assert len(seen) == len(set(seen))
    assert sum("the same line here." in (r["text"] or "").lower() for r in kept.values()) == 1
    assert {r["key"] for r in kept.values()} == {"k"}


def test_fingerprints_of_equal_and_edited_texts(documents, by_id):
    rows = {r["doc_id"]: r for r in fingerprints.edited_fingerprints(documents).collect()}
    order = sorted(by_id, reverse=True)
    for doc_id, after in zip(order, order[1:] + order[:1], strict=True):
        text, following = by_id[doc_id] or "", by_id[after] or ""
        half = len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        row = rows[doc_id]
        assert (row["n_chars"], row["edited_sha256"]) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        one, two = shingles(text), shingles(edited)
        assert row["near_edited"] == pytest.approx(len(one & two) / len(one | two) if one | two else 1, abs=0.15)
    prints = {}
    for doc_id, text in by_id.items():
        assert prints.setdefault(text or "", rows[doc_id]["fingerprint"]) == rows[doc_id]["fingerprint"]


def test_word_probability_sums_over_segmentations():
    with open(vocabulary("piece_bpe_32k.model"), "rb") as file:
        lattice = language_model.Lattice(file.read())
    from sentencepiece import SentencePieceProcessor
    model = SentencePieceProcessor(model_file=vocabulary("piece_bpe_32k.model"))
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    weights = dict(zip(pieces, lattice.logs, strict=False))

    def total(text):
        return 1.0 if not text else sum(math.exp(weights[text[:k]]) * total(text[k:])
                                        for k in range(1, len(text) + 1) if text[:k] in weights)

    for word in ("the", "station", "zz"):
        assert lattice.spelled([word, "other"])[0] == pytest.approx(math.log(total("▁" + word)))


def test_text_scores_have_the_exact_baseline(documents, by_id):
    training = {i: words(t) for i, t in by_id.items() if i % 4}
    counts = {}
    for own in training.values():
        for token in [*own, None]:
            counts[token] = counts.get(token, 0) + 1
    total = sum(counts.values())
    rows = language_model.score_texts(documents, vocabulary("piece_bpe_32k.model"), F.col("doc_id") % 4 != 0).collect()
    assert len(rows) == len(by_id)
    for row in rows:
        tokens = [*words(by_id[row["doc_id"]]), None]
        base = sum(math.log10((counts.get(t, 0) + 1) / (total + len(counts) + 1)) for t in tokens)
        assert row["base_score"] == pytest.approx(base)
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (
            len(tokens), sum(t in counts for t in tokens), total)
        assert -math.inf < row["score"] < 0


def test_classifier_on_held_out_documents(spark):
    rng = random.Random(1)
    rows = []
    for i in range(400):  # made up: bad documents are full of marks
        mark = "" if i % 4 else rng.choice(["$$$", "###", " |"])
        rows.append((i, " ".join(rng.choice(["ab", "tree", "house", "of"]) + mark for _ in range(60)), int(i % 4 > 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    scores = quality.score_quality(table.drop("quality"), table, F.col("doc_id") % 3 != 1).collect()
    held = [(r["predicted"], int(r["doc_id"] % 4 > 0)) for r in scores if r["doc_id"] % 3 == 1]
    assert sum(p == q for p, q in held) >= 0.95 * len(held)
    assert all(0 <= r["score"] <= 1 for r in scores)


def test_nearest_vectors_and_ties(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(900, 12)) * rng.uniform(0.5, 2, (900, 1))
    vectors[500:560] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1001, []), (1002, [0.0] * 12), (1003, [math.nan] * 12), (1004, [None] * 12), (None, [1.0] * 12)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = nearest.nearest(table, F.col("vec_id") % 20 == 0, top=5).toPandas().sort_values(["query_id", "rank"])
    hits = 0
    for query in range(0, 900, 20):
        scores = (vectors * vectors[query]).sum(1)
        scores[query] = -math.inf
        best = np.lexsort((np.arange(900), -scores))[:5]
        hits += len(set(best) & set(found.loc[found["query_id"] == query, "vec_id"]))
    assert hits >= 0.9 * 45 * 5
    assert set(found["query_id"]) == set(range(0, 900, 20))


@pytest.mark.parametrize(("html", "text"), [
    ("<p>a<p>b <b>c</b>d\n e<br>f", "a\n\nb cd e\nf"),
    ("<ul><li>one<li>two<ul><li>in</ul><li>three</ul>after", "- one\n- two\n  - in\n- three\n\nafter"),
    ("<ol start=3><li>x<li>y</ol>", "3. x\n4. y"),
    ("<table><tr><th>Name<th>Qty<tr><td>Melon<td>12</table>", "Name   Qty\nMelon  12"),
    ("<style>.x{display:none}</style><div class=x>no</div>yes<span hidden>no</span>", "yes"),
    ("<title>t</title>hi<script>no</script> there", "hi there"),
    ("<pre>a\n  b\n\nc</pre>d", "a\n  b\n\nc\n\nd"),
    ("</td></table></li>x &lt;&copy;", "x <©"),
    ("<div>" * 3000 + "deep", "deep"),
    ("<style>@media print{.m{display:none}}@media (max-width:600px){.m{display:none}}</style><p class=m>menu", "menu"),
    ("<style media=print>p{display:none}</style><noscript><style>p{display:none}</style></noscript><p>a", "a"),
    ("<style>.m{display:none}@media screen and (min-width:48em){.md\\:b{display:block}}</style><p class='m md:b'>a<p class=m>b", "a"),
    ("<style>.m{display:none}/* } */.m{display:block}</style><p class=m>a", "a"),
    ("<style>.m{display:none}</style><p class=m>a<style>.m{display:block}</style>", "a"),
    ("<style>.m{display:none}.on>.m{display:block}</style><div class=on><p class=m>a</div><div><p class=m>b</div>", "a"),
    ("<div style='visibility:hidden'>a<b style='visibility:visible'>b</b></div>", "b"),
    ("<math><mi>x</mi><mo>=</mo><mn>2</mn></math>", "x=2"),
    ("<svg><title>t</title><defs/><path d='M0'/><text>one</text><text>two</text></svg>", "one\ntwo"),
    ("<p>Size <select><option>S<option>M</select><textarea>\na\n b</textarea>", "Size\nS\nM\na\n b"),
    (None, ""),
])
def test_page_text(html, text):
    assert html_text.page_text(html) == text


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    for result in (near_dedup.near_duplicates(none), packing.pack(none, vocabulary("word_bpe_49k.json")), mixing.mix(none),
                   passages.passage_report(none), lines.without_repeated_lines(none), fingerprints.edited_fingerprints(none),
                   language_model.score_texts(none, vocabulary("piece_bpe_32k.model"), F.lit(True)),
                   quality.score_quality(none, labels, F.lit(True)), nearest.nearest(vectors, F.lit(True)),
                   html_text.extract_text(pages)):
        assert result.count() == 0


@pytest.mark.parametrize("letters", [b"\0a", b"ab", b"abcd", bytes(range(256)), b"a"])
def test_suffix_order_equals_sorting(letters):
    rng = random.Random(3)
    for _ in range(40):
        strings = [bytes(rng.choice(letters) for _ in range(rng.choice([0, 1, 5, 20, 60]))) for _ in range(rng.randint(1, 8))]
        data, begins, ends = suffixes.joined(strings)
        suffix = {b + i: s[i:] for s, b in zip(strings, begins.tolist(), strict=True) for i in range(len(s))}
        order = suffixes.suffix_order(data, begins, ends).tolist()
        assert sorted(order) == sorted(suffix)
        assert [suffix[p] for p in order] == sorted(suffix.values())
