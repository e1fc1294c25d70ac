"""Token counts and packed sequences against the tokenizer library itself."""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from thermogrid.llm import packing, token_counts, word_encoding
from thermogrid.llm.storage import tokenizer_bytes

ODD_TEXTS = [
    None, "", " ", "\n\n", "  two  blanks \n\n tab\t", "<|endoftext|> in a<|endoftext|>text", "it's 'll ''s", "½ x² 12 naïve",
    "no\xa0break \x85 next \x1c sep", "日本語 テスト", "Ωmega ∑ 😀", "Գ \U00010940 new letters", "a" * 5000, "The the THE. the, ß İ",
]


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(i, t, "x") for i, t in enumerate(ODD_TEXTS)] + [(3, "repeated row", "x"), (3, "repeated row", "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")  # a column named like a result


def test_counts_equal_the_library(spark, odd_docs):
    library = Tokenizer.from_str(tokenizer_bytes("byte_bpe_50k.json").decode())
    for r in token_counts.token_count_report(odd_docs, "byte_bpe_50k.json", limit=100).collect():
        texts = [ODD_TEXTS[r.doc_id] or "", "repeated row"]
        counts = [len(library.encode(t, add_special_tokens=False).ids) for t in texts]
        assert (r.n_tokens, r.n_bytes) in [(c, len(t.encode())) for c, t in zip(counts, texts)]
        assert r.over_limit == (r.n_tokens > 100)


@pytest.mark.parametrize("most", [5, 200_000])
def test_ids_and_decoded_texts_equal_the_library(spark, odd_docs, most):
    library = Tokenizer.from_str(tokenizer_bytes("word_bpe_49k.json").decode())
    docs = odd_docs.withColumnRenamed("n_tokens", "ids")  # a column named like a result
    rows = word_encoding.decode_documents(word_encoding.encode_documents(docs, "word_bpe_49k.json", most), "word_bpe_49k.json").collect()
    want = [(i, library.encode(t or "", add_special_tokens=False).ids) for i, t in [*enumerate(ODD_TEXTS), (3, "repeated row"), (3, "repeated row")]]
    as_library = Counter((i, np.array(ids, dtype="<u4").tobytes(), library.decode(ids, skip_special_tokens=False)) for i, ids in want)
    assert Counter((r.doc_id, bytes(r.ids), r.decoded) for r in rows) == as_library
    assert word_encoding.encode_documents(docs.where("false"), "word_bpe_49k.json").count() == 0


def test_table_keeps_the_most_frequent_words(spark):
    words = spark.range(1, 101).selectExpr("cast(id as string) as word", "id as n")
    kept = {r.n for r in word_encoding.most_frequent(words, 30).collect()}
    assert 20 < len(kept) <= 30 and kept == set(range(min(kept), 101))
    assert word_encoding.most_frequent(words, 100).count() == 100 and word_encoding.most_frequent(words.where("false"), 3).count() == 0


def test_every_document_is_packed_whole(spark, odd_docs):
    library = Tokenizer.from_str(tokenizer_bytes("word_bpe_49k.json").decode())
    rows = packing.packed_documents(odd_docs, "word_bpe_49k.json", capacity=64).collect()
    pieces = Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows)
    want = Counter()
    for doc_id, text in [*enumerate(ODD_TEXTS), (3, "repeated row"), (3, "repeated row")]:
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        want.update((doc_id, i // 64, i, len(ids[i:i + 64]), zlib.crc32(ids[i:i + 64].tobytes())) for i in range(0, len(ids), 64))
    assert pieces == want
    by_sequence: dict = {}
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in by_sequence.values():
        parts.sort()
        assert [at for at, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
        assert sum(n for _, n in parts) <= 64


def test_sequences_hold_the_placed_ids(spark, odd_docs):
    rows = packing.packed_sequences(odd_docs, "word_bpe_49k.json", capacity=64).collect()
    assert all(len(r.ids) == 4 * r.n_tokens <= 256 for r in rows)
    assert sum(len(set(r.doc_ids)) for r in rows) >= len(ODD_TEXTS)


def test_pieces_of_one_length_are_numbered_in_shares(spark, monkeypatch):
    monkeypatch.setattr(packing, "ROWS_PER_NUMBERING", 7)
    pieces = spark.range(100).selectExpr("id as doc_id", "0 as piece", "cast(if(id < 90, 5, id % 10 + 1) as long) as length")
    rows = packing.pack(pieces, 10).collect()
    taken = Counter((r.sequence_id, at) for r in rows for at in range(r.offset, r.offset + r.length))
    assert len(rows) == 100 and max(taken.values()) == 1 and max(at for _, at in taken) < 10


def test_empty_table(spark, odd_docs):
    none = odd_docs.where("false")
    assert packing.packed_documents(none, "word_bpe_49k.json").count() == 0
    assert token_counts.token_count_report(none, "byte_bpe_50k.json").count() == 0


def test_fullest_combination_equals_brute_force():
    rng = np.random.default_rng(3)
    for _ in range(60):
        counts = {int(n): int(rng.integers(1, 4)) for n in rng.choice(np.arange(3, 30), 5, replace=False)}
        room = int(rng.integers(1, 60))
        sums = {0}
        for n, c in counts.items():
            sums = {s + k * n for s in sums for k in range(c + 1) if s + k * n <= room}
        got = packing.fullest(counts, room)
        assert sum(n * k for n, k in got.items()) == max(sums)
        assert all(k <= counts[n] for n, k in got.items())
