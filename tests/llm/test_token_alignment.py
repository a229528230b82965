"""Token alignment against a plain comparison of both tokenizers' whole encodings."""

from __future__ import annotations

import os
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tidelake.llm import token_alignment as ta
from tidelake.session import work_dir

FOLDER = os.environ.get("TOKENIZER_DIR", "")
FILES = (os.path.join(FOLDER, ta.BYTE_LEVEL_FILE), os.path.join(FOLDER, ta.PIECE_FILE))
# invented scraps that are awkward to part: doubled and odd spaces, signs of several bytes, names of special tokens
SCRAPS = ["a", "Th", "e", " ", " ", "  ", "\n", "\t", "é", "漢字", "1", "23", ".", ",", "'s", "▁", "<|endoftext|>", "</s>", "<0x41>", "🙂",
          "　", "\x1c", "\x00", "\r\n", "I'll", " word", " another", "ﬁ", "-"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    made = ["".join(rng.choice(SCRAPS) for _ in range(rng.randint(0, 30))) for _ in range(400)]
    return made + [None, "", made[7], "no" * 3000, "the same words again " * 400]


@pytest.fixture(scope="module")
def expected(texts):
    """Numbers of tokens and groups, groups as text and linked ids of each text, by offsets of whole encodings."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer, decoders

    byte_level, pieces = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    byte_level.encode_special_tokens = True
    assert isinstance(byte_level.decoder, decoders.ByteLevel)
    bytes_a = ta.Aligner(*(open(f, mode).read() for f, mode in zip(FILES, ("r", "rb"))))._bytes_a

    def piece_bytes(i):
        return bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode()

    found = []
    for text in texts:
        whole = f" {text}".encode()
        a = byte_level.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = pieces.encode(text) if text else []
        if b"".join(bytes_a[i] for i in a) != whole or b"".join(map(piece_bytes, b)) != whole:
            found.append((0, 0, 0, "", []))
            continue
        owner_a = [k for k, i in enumerate(a) for _ in bytes_a[i]]
        owner_b = [k for k, i in enumerate(b) for _ in piece_bytes(i)]
        links = list(dict.fromkeys(zip(owner_a, owner_b)))
        groups, start = [], (0, 0)
        for at in range(1, len(whole) + 1):
            if at == len(whole) or (owner_a[at] != owner_a[at - 1] and owner_b[at] != owner_b[at - 1]):
                end = (owner_a[at - 1] + 1, owner_b[at - 1] + 1)
                groups.append("|".join(",".join(map(str, ids[s:e])) for ids, s, e in zip((a, b), start, end)))
                start = end
        found.append((len(a), len(b), len(groups), ";".join(groups), [(a[i], b[j]) for i, j in links]))
    return found


@pytest.mark.parametrize("range_chars", [7, 1 << 16])
def test_groups_of_whole_texts_and_of_ranges_composed_across_tasks(spark, texts, expected, range_chars):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'x' as links", "1 as row")
    got = {r["doc_id"]: r for r in ta.align_tokens(docs, *FILES, range_chars=range_chars).collect()}
    assert len(got) == len(texts)
    for doc_id, want in enumerate(expected):
        r = got[doc_id]
        assert (r["n_a"], r["n_b"], r["n_groups"], r["groups"], len(r["links"]) // 4) == (*want[:4], len(want[4])), repr(texts[doc_id])


@pytest.mark.parametrize("broadcast_links", [5, 10_000])
def test_links_weighed_by_broadcast_counts_and_by_join(spark, texts, expected, broadcast_links):
    counts = Counter(link for *_, links in expected for link in links)
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(n, best.get(b, 0))
    path = f"{work_dir(spark, 'test')}/aligned"
    ta.align_tokens(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), *FILES).write.parquet(path)
    got = ta.weigh_links(spark.read.parquet(path), ta.piece_ids(FILES[1]), broadcast_links).collect()
    assert {r["doc_id"]: (r["n_links"], r["count_sum"], r["n_best"]) for r in got} == {
        i: (len(links), sum(counts[x] for x in links), sum(counts[x] == best[x[1]] for x in links)) for i, (*_, links) in enumerate(expected)}


def test_fragments_compose_in_any_order(texts):
    aligner = ta.Aligner(*(open(f, mode).read() for f, mode in zip(FILES, ("r", "rb"))))
    rng = random.Random(8)
    for text in filter(None, texts[:300]):
        i, j = sorted(rng.choices(range(len(text) + 1), k=2))
        x, y, z = (aligner.fragment(part) for part in (text[:i], text[i:j], text[j:]))
        left, right = aligner.compose(aligner.compose(x, y), z), aligner.compose(x, aligner.compose(y, z))
        assert aligner.finish(left) == aligner.finish(right) == aligner.texts([text])[0]


def test_remembered_words_take_bounded_memory():
    aligner = ta.Aligner(*(open(f, mode).read() for f, mode in zip(FILES, ("r", "rb"))))
    tracemalloc.start()
    for start in range(0, 200_000, 5_000):
        aligner.texts([" ".join(f"w{i}" for i in range(start, start + 5_000))])  # made-up words, none twice
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 55e6


def test_links_of_a_large_batch_are_counted_in_slices():
    one = np.arange(4000, dtype=ta.LINK).tobytes()
    batch = pa.RecordBatch.from_arrays([pa.array([one] * 4000, pa.binary())], ["links"])  # 64 MB
    tracemalloc.start()
    found = Counter()
    for counts in ta.count_links(iter([batch])):
        found.update(dict(zip(counts["link"].to_pylist(), counts["n"].to_pylist())))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == dict.fromkeys(range(4000), 4000) and peak < 48e6


def test_an_empty_table_gives_no_rows(spark):
    path = f"{work_dir(spark, 'test')}/aligned"
    ta.align_tokens(spark.createDataFrame([], "doc_id long, text string"), *FILES).write.parquet(path)
    assert ta.weigh_links(spark.read.parquet(path), 10).count() == 0
