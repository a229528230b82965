"""Corpus operators against plain Python on small rows with nulls, repeats, ties and odd texts."""

from __future__ import annotations

import base64
import glob
import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from tidelake.llm import decontamination, exact_dedup, packing, quality, repeated_text, sharding, simhash, toxicity, url_filter, warc
from tidelake.llm.components import connected
from tidelake.session import shared_root, shuffles_dropped, work_dir

DOCS = "doc_id long, text string, source string"
WORDS = "amber basin cedar delta ember fjord grove haven islet jetty knoll ledge marsh north ocean prairie quarry ridge shore tundra".split()


def prose(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "s", "ly", "ing"]) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(3)
    texts = [prose(rng, n) for n in (1, 2, 5, 30, 60, 90, 120, 400)]
    texts += [texts[4], texts[4].upper(), texts[5][:200] + " " + prose(rng, 9) + " " + texts[6][100:], None, "", " \n", "É a", "é a", "x" * 500, "x" * 60]
    rows = [(i, t, None if i == 3 else f"s{i % 3}") for i, t in enumerate(texts)]
    rows += [rows[7], (None, texts[3], "s1"), (None, None, None)]
    return spark.createDataFrame(rows, DOCS)


def test_shards_are_even_gapless_and_mixed(spark):
    rows = [(i % 997, "a" if i % 3 else "b" if i % 2 else None, "x") for i in range(1000)]
    placed = sharding.interleave(spark.createDataFrame(rows, "doc_id long, source string, shard string"), 7).collect()
    sizes = Counter(r["shard"] for r in placed)
    assert len(placed) == 1000 and set(sizes) == set(range(7)) and max(sizes.values()) - min(sizes.values()) <= 1
    for shard in sizes:
        mine = [r for r in placed if r["shard"] == shard]
        assert sorted(r["slot"] for r in mine) == list(range(len(mine)))
        for source, share in (("a", 2 / 3), ("b", 1 / 6), (None, 1 / 6)):
            assert abs(sum(r["source"] == source for r in mine) - share * len(mine)) <= 2


@pytest.mark.parametrize("part_bytes", [40, 1 << 24])
def test_equal_texts_with_and_without_split_groups(docs, part_bytes):
    rows = [(r["doc_id"], (r["text"] or "")) for r in docs.collect()]
    fold = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    groups: dict[str, list] = {}
    for doc_id, text in rows:
        groups.setdefault(text.translate(fold), []).append(doc_id)
    want = Counter()
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        want.update((i, keep, len(ids), i == keep, hashlib.sha256(text.encode()).hexdigest()) for i in ids)
    got = exact_dedup.equal_texts(docs, keep="largest", part_bytes=part_bytes)
    assert Counter(map(tuple, got.collect())) == want


def test_url_rules(spark):
    rules = spark.createDataFrame(url_filter.PAGE_RULES, "host string, path string, verdict string")
    cases = [("http://A.Example.ORG/es/1", "example.org/es/", "block"), ("x://example.org/en/12?q", "example.org/en/1", "block"),
             ("http://b.org/", "org/", "allow"), ("http://borg/", None, "allow"), ("http://b.org", None, "allow"), ("a.com/de/", None, "allow"),
             ("http://a.com/de/?x", "com/de/", "block"), (None, None, "allow"), ("", None, "allow"), ("http://b.org/", "org/", "allow")]
    urls = spark.createDataFrame([(i, url, "clash") for i, (url, *_) in enumerate(cases)], "page_id long, url string, rule string")
    got = url_filter.judge_urls(urls, rules).orderBy("page_id").collect()
    assert [(r["rule"], r["verdict"]) for r in got] == [tuple(case[1:]) for case in cases]
    assert (got[0]["host"], got[0]["path"]) == ("a.example.org", "/es/1")


def test_leaks_as_written_and_with_new_parameters(spark):
    # questions made up for the test
    item = "A train leaves at 9 and drives 120 km to the town where, says Anna, it waits 9 minutes before it returns."
    other = item.replace("120", "75").replace("9", "7").replace("Anna", "Boris")
    unlike = item.replace("at 9", "at 4").replace("120", "75")  # the two nines differ now
    texts = [f"Intro words here. {item} More.", f"Before it {other} After.", item.upper(), "A train leaves at 9 and never comes back at all.", None, "", unlike]
    benchmark = spark.createDataFrame([(5, item), (6, "too short"), (7, None)], "item_id long, text string")
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(0, texts[0])], "doc_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.contaminated(rows, benchmark).collect()}
    assert found == {(0, 5), (1, 5), (2, 5)}
    kept = decontamination.without_contaminated(rows, benchmark).collect()
    assert sorted(r["doc_id"] for r in kept) == [3, 4, 5, 6]


def test_leaks_with_new_names_at_sentence_starts(spark):
    # questions made up for the test
    item = "Tom has 3 apples. Tom buys 4 more. Tom eats 2. How many apples does Tom have?"
    only_first = "Anna picks 12 pears and gives 5 of them away. How many pears are left in the basket?"
    texts = [item.replace("Tom", "Ben").replace("3", "8").replace("4", "6").replace("2", "5"),
             only_first.replace("Anna", "Émile").replace("12", "30"), item.replace("Tom", "Ben", 2).replace("3", "8")]
    benchmark = spark.createDataFrame([(1, item), (2, only_first)], "item_id long, text string")
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {(r["doc_id"], r["item_id"]) for r in decontamination.contaminated(rows, benchmark).collect()} == {(0, 1), (1, 2)}


def test_leak_with_one_changed_number(spark):
    # a question made up for the test
    item = "2 " + " ".join(a + b for a in WORDS[:2] for b in WORDS[:19]) + " 2"
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    rows = spark.createDataFrame([(0, item[:-1] + "3"), (1, item)], "doc_id long, text string")
    found = {r["doc_id"]: (r["windows"], r["similarity"]) for r in decontamination.contaminated(rows, benchmark).collect()}
    assert found == {0: (35, 35 / 36), 1: (36, 1.0)}


def test_tree_search_connects_what_brute_force_does(monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 32)
    rng = np.random.default_rng(5)
    points = rng.integers(0, 2 ** 63, 600, dtype=np.uint64)
    near = points[rng.integers(0, 40, 500)] ^ (np.uint64(1) << rng.integers(0, 64, 500).astype(np.uint64))
    points = np.unique(np.concatenate([points, near]))

    def parts(links):
        root = {int(p): int(p) for p in points}

        def find(x):
            while root[x] != x:
                x = root[x]
            return x
        for a, b in links:
            a, b = find(int(a)), find(int(b))
            root[max(a, b)] = min(a, b)
        return [find(int(p)) for p in points]

    brute = np.argwhere(np.bitwise_count(points[:, None] ^ points[None]) <= 2)
    found = [pair for leaf in simhash._route(simhash._grow(points[::3], 4), points, points[:0], 2)
             for a, b in simhash._links(np.sort(leaf[1]), leaf[2], 2) for pair in zip(a, b)]
    assert parts(found) == parts(points[brute])


def test_near_duplicates_and_components(spark, docs):
    got = {r["doc_id"]: r for r in simhash.near_duplicates(docs).collect() if r["doc_id"] is not None}
    assert got[8]["component_id"] == got[9]["component_id"] == 4 and got[7]["component_id"] == 7
    assert {got[i]["fingerprint"] for i in (11, 12, 13)} == {"0" * 16} and got[13]["component_id"] == 11
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
    links = spark.createDataFrame([(i, i + 1) for i in range(9)] + [(20, 21), (21, 20), (5, 5)], "x long, y long")
    assert {tuple(r) for r in connected(links).collect()} == {(i, 0) for i in range(1, 10)} | {(21, 20)}


@pytest.mark.parametrize("stage", [corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies])
def test_copies_with_missing_reused_and_repeated_ids(spark, stage):
    rng = random.Random(8)
    a, b, c, d, e, f = (prose(rng, 80) for _ in range(6))
    rows = [(1, a), (None, a), (None, b), (None, c), (None, c), (2, d), (3, d), (3, e), (4, f), (4, f)]
    kept = stage(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert Counter(map(tuple, kept)) == Counter([(1, a), (None, b), (None, c), (2, d), (3, e), (4, f)])


def test_repeated_passages(docs):
    rows = sorted({(r["doc_id"] if r["doc_id"] is not None else 1 << 62, (r["text"] or "").encode()) for r in docs.collect()})
    first: dict[bytes, int] = {}
    for i, text in rows:
        for k in range(len(text) - 49):
            first.setdefault(text[k:k + 50], i)
    want = set()
    for i, text in rows:
        gone = set().union(*(range(k, k + 50) for k in range(len(text) - 49) if first[text[k:k + 50]] < i))
        want.add((None if i == 1 << 62 else i, bytes(c for k, c in enumerate(text) if k not in gone), len(text), len(gone), sum(k - 1 not in gone for k in gone)))
    got = repeated_text.without_repeats(docs).collect()
    assert len(got) == docs.count() and {(r[0], bytes(r[1]), *r[2:]) for r in got} == want


def test_repeated_passages_store_little(spark):
    text = random.Random(4).randbytes(150_000).hex()  # random digits, made up for the test
    docs = spark.createDataFrame([(i, text) for i in range(10)], "doc_id long, text string")
    before = set(glob.glob(stored := f"{shared_root(spark).removeprefix('file:')}/tidelake/repeats-*"))
    assert sorted(tuple(r) for r in repeated_text.without_repeats(docs).select("n_removed", "n_spans").collect()) == [(0, 0)] + [(300_000, 1)] * 9
    (folder,) = set(glob.glob(stored)) - before
    assert sum(os.path.getsize(f) for f in glob.glob(f"{folder}/**/*.parquet", recursive=True)) < len(text)


def test_shuffles_are_dropped_only_inside(spark):
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key)
    with pytest.raises(ValueError), shuffles_dropped(spark):
        assert spark.conf.get(key) == "true"
        raise ValueError
    assert spark.conf.get(key) == before


def test_archives_round_trip_in_small_ranges(spark):
    payloads = ["<p>one</p>", None, "", "<p>one</p>", "a\r\n\r\nWARC/1.1\r\n\r\n" * 50, "é" * 9000]
    pages = spark.createDataFrame([(i, "http://x/\r\ny" if i else None, p) for i, p in enumerate(payloads)], "page_id long, url string, html string")
    folder = f"{work_dir(spark, 'warc-test')}/archives"
    warc.write_archives(pages, folder)
    for size in (97, 1 << 20):
        records = {int(r["fields"]["Page-ID"]): r for r in warc.read_archives(spark, folder, size).collect()}
        assert len(records) == 6
        for i, payload in enumerate(payloads):
            body, revisit = (payload or "").encode(), {0: "3", 1: "2"}.get(i)
            assert records[i]["fields"].get("Refers-To-Page-ID") == revisit
            assert records[i]["fields"]["WARC-Payload-Digest"] == "sha1:" + base64.b32encode(hashlib.sha1(body).digest()).decode()
            assert records[i]["length"] == (0 if revisit else len(body))


def test_archives_with_missing_reused_and_repeated_ids(spark):
    rows = [(1, "a", "same"), (9, "b", "same"), (9, "b", "same"), (None, "c", "same"), (9, "b", "other"),
            (None, "d", "none"), (None, "e", "none"), (None, None, None), (3, None, "alone")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = Counter(tuple(r) for r in warc.archive_and_describe(pages)
                  .select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to").collect())
    kinds = ["revisit", "response", "response", "revisit", "response", "revisit", "response", "response", "response"]
    assert got == Counter((i, len(p or ""), base64.b32encode(hashlib.sha1((p or "").encode()).digest()).decode(), kind,
                           9 if kind == "revisit" and p == "same" else None) for (i, _, p), kind in zip(rows, kinds))


def test_encoder_equals_the_tokenizer_and_plans_fit():
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    vocabulary = open(path, encoding="utf-8").read()
    texts = ["", "Hello, World... a.b,c x's, X'S ÉTÉ. 3.5, ... ,,. a.", "a_, b. c<|endoftext|>d", "é x́ ́y\tz\x85w Σας ΟΔΟΣ", "\r\n a\x1cb", "क़ b, c"]
    whole = [np.array(e.ids, "<u4").tobytes() for e in Tokenizer.from_str(vocabulary).encode_batch(texts, add_special_tokens=False)]
    assert packing._Encoder(vocabulary)(texts) == whole
    for text in ("call foo(bar), then", 'say "word", then', "use e.g., then", "50%. then", "one, two), three. four", "İ, b", "क़, b", ", b"):
        assert packing._Encoder(vocabulary)([text]) == [np.array(Tokenizer.from_str(vocabulary).encode(text, add_special_tokens=False).ids, "<u4").tobytes()]
    counts = {4096: 3, 3000: 5, 1096: 4, 700: 9, 1: 100}
    for capacity in (packing.Capacity(), packing.Capacity(documents=3)):
        held: dict[int, list] = {}
        for length, _, count, sequence, each, offset in packing.best_fit(counts, capacity):
            for k in range(count):
                held.setdefault(sequence + k // each, []).append((offset + k % each * length, length))
        assert Counter(n for pieces in held.values() for _, n in pieces) == counts
        for pieces in map(sorted, held.values()):
            assert [at for at, _ in pieces] == [sum(n for _, n in pieces[:k]) for k in range(len(pieces))]
            assert sum(n for _, n in pieces) <= 4096 and len(pieces) <= capacity.documents


def test_toxic_wording_of_a_small_language_is_typical(spark):
    # texts and insults made up for the test
    rng = random.Random(12)
    rows = [(1, f"{prose(rng, 30)} gronklout {prose(rng, 9)}") for _ in range(400)] + [(0, prose(rng, 40)) for _ in range(1200)]
    rows += [(1, f"{prose(rng, 20)} zibrandolo {prose(rng, 20)}") for _ in range(8)]
    rows += [(1, f"{prose(rng, 40)} harmlessword")] * 8  # one text copied
    toxic, _ = toxicity.typical_pieces(spark.createDataFrame(rows, "label int, text string"))
    assert any(" zibrandolo ".startswith(piece) for piece in toxic) and any(" gronklout ".startswith(piece) for piece in toxic)
    assert not any(" harmlessword ".startswith(piece) for piece in toxic)


def test_classifiers_on_held_out_texts(spark):
    # texts and insults made up for the test
    rng, rows, labels = random.Random(11), [], []
    for i in range(600):
        toxic, junk = i % 4 == 0, i % 5 == 0
        words = prose(rng, rng.randint(40, 90)).split()
        if toxic:
            words[3:3] = rng.sample(["gronklout", "vilesnarf", "mudbrained"], 2)
        rows.append((i, " ".join(w + "$$$" * junk for w in words)))
        labels.append((i, int(not junk), int(toxic)))
    docs = spark.createDataFrame(rows + [(900, None), (901, "")], "doc_id long, text string")
    marks = spark.createDataFrame(labels[:400] + [(None, 1, 1), (5000, None, None)], "doc_id long, quality int, toxic int")
    kept = {r["doc_id"] for r in quality.select_quality(docs, marks).filter("kept").collect()}
    assert np.mean([(i in kept) == bool(good) for i, good, _ in labels[400:]]) > 0.95
    fit = docs.join(marks, "doc_id").selectExpr("doc_id id", "text", "toxic label")
    scores = {r["doc_id"]: r["score"] for r in toxicity.toxicity_scores(docs, fit).collect()}
    assert np.mean([(scores[i] >= 0.5) == bool(toxic) for i, _, toxic in labels[400:]]) > 0.9 and scores[900] == scores[901] == 0
