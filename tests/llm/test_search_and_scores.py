"""Near-duplicate groups, vector search, likelihoods and piece encoding against brute force."""

from __future__ import annotations

import math
import random
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from thermogrid.llm import lattice_scores, metric_tree, piece_encoding, shingle_join
from thermogrid.llm.storage import tokenizer_bytes
from thermogrid.operators.components import components


def shingle_set(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 3]) for i in range(len(words) - 2)} or ({tuple(words)} if words else set())


@pytest.mark.parametrize("block", [3, 256])
def test_groups_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(shingle_join, "BLOCK", block)
    monkeypatch.setattr(shingle_join, "SKETCHED_BLOCK", block)
    rng = random.Random(5)
    texts = [None, "", " \n ", "one", "One", "one two", "one two three", "x " * 40]
    for length in (5, 12, 21, 35, 60, 130, 400):
        words = [f"w{rng.randrange(5000)}" for _ in range(length)]
        for _ in range(9):
            copy = list(words)
            for _ in range(rng.randrange(0, 2 + length // 40)):
                copy[rng.randrange(length)] = "new"
            texts.append(" ".join(copy[:length - rng.randrange(2)]))
    sets, group = [shingle_set(t) for t in texts], list(range(len(texts)))
    for i, j in product(range(len(texts)), repeat=2):
        if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 90 * len(sets[i] | sets[j]):
            low, high = sorted((group[i], group[j]))
            group = [low if g == high else g for g in group]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, component_id long")
    rows = {r.doc_id: r for r in shingle_join.near_duplicate_groups(docs).collect()}
    assert [rows[i].component_id for i in range(len(texts))] == group
    assert [rows[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    kept = shingle_join.keep_first_of_groups(docs.union(docs.limit(4)))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group)) and kept.columns == docs.columns
    assert shingle_join.near_duplicate_groups(docs.where("false")).count() == 0


@pytest.mark.parametrize("percent", [80, 90])
def test_linked_sets_share_a_signature(percent):
    rng = np.random.default_rng(percent)
    linked = 0
    for _ in range(3000):
        size = int(rng.integers(1, 400))
        first = np.unique(rng.integers(0, 1 << 63, size, dtype=np.uint64))
        changed = int(rng.integers(0, 2 + size * (100 - percent) // percent))
        second = np.unique(np.concatenate((first[rng.permutation(len(first))[changed // 2:]], rng.integers(0, 1 << 63, changed - changed // 2, dtype=np.uint64))))
        if 100 * len(np.intersect1d(first, second)) >= percent * len(np.union1d(first, second)):
            linked += 1
            assert len(np.intersect1d(*(shingle_join.signatures(s, percent) for s in (first, second))))
    assert linked > 1000


def test_unrelated_texts_with_common_signatures_form_no_cluster(spark, monkeypatch):
    rng, clusters = random.Random(3), []
    monkeypatch.setattr(shingle_join, "components", lambda edges: clusters.append(components(edges)) or clusters[-1])
    notice = " ".join(f"notice{i}" for i in range(60))  # made up: a passage that all texts repeat
    texts = [notice + " " + " ".join(f"w{rng.randrange(10 ** 6)}" for _ in range(60)) for _ in range(200)]
    texts.append(texts[0] + " end")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    groups = shingle_join.near_duplicate_groups(docs, 80, 5)
    assert {r.doc_id for r in groups.where("doc_id != component_id").collect()} == {200}
    assert clusters[0].count() == 2


def test_sketches_differ_in_no_more_bits_than_sets_in_shingles():
    rng = np.random.default_rng(1)
    for size in (1, 40, 511, 513, 3000):
        first = np.unique(rng.integers(0, 1 << 63, size, dtype=np.uint64))
        second = np.unique(np.concatenate((first[size // 9:], rng.integers(0, 1 << 63, size // 7, dtype=np.uint64))))
        sketches = [shingle_join.sketch(s) for s in (first, second)]
        folded = [shingle_join._folded(s, min(map(len, sketches))) for s in sketches]
        assert np.bitwise_count(folded[0] ^ folded[1]).sum() <= len(np.setxor1d(first, second))


def test_texts_of_a_cluster_are_hashed_in_one_python_step(spark, monkeypatch):
    steps = []

    def watched(edges):
        steps.append(edges._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython"))
        return components(edges)

    monkeypatch.setattr(shingle_join, "components", watched)
    words = " ".join(f"word{i}" for i in range(60))
    docs = spark.createDataFrame([(1, words), (2, words + " more"), (3, "other text")], "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in shingle_join.near_duplicate_groups(docs).collect()} == {1: 1, 2: 1, 3: 3}
    assert steps == [0, 1]


def test_different_texts_stay_under_a_shared_or_missing_id(spark):
    a, b, c, d = (" ".join(f"{name}{i}" for i in range(30)) for name in "abcd")
    rows = [(None, a), (None, b), (None, b), (None, ""), (None, None), (1, c), (5, c), (5, d), (5, d), (7, a), (8, ""), (8, "")]
    kept = shingle_join.keep_first_of_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(repr, map(tuple, kept))) == sorted(map(repr, [(7, a), (None, b), (None, ""), (None, None), (1, c), (5, d), (8, "")]))


def test_corpus_drops_copies_with_a_few_words_replaced(spark):
    words = [f"w{i}" for i in range(100)]
    near, far = list(words), list(words)
    for i in (30, 60):
        near[i] = "new"  # shares 86 of 106 five-word shingles, but only 92 of 104 three-word ones
    for i in (20, 50, 80):
        far[i] = "other"  # shares 81 of 111 with the first
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate((words, near, far))], "doc_id long, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.drop_copies(spark, docs, "").collect()) == [0, 2]


def test_components_of_paths_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 120)] + [(200, 200), (7, 3)]
    got = {r.node: r.component for r in components(spark.createDataFrame(edges, "x long, y long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 120)}


def test_vector_search_equals_all_products(spark, monkeypatch):
    monkeypatch.setattr(metric_tree, "TREE", 150)
    monkeypatch.setattr(metric_tree, "PAGE", 8)
    rng = np.random.default_rng(4)
    vectors = [rng.normal(size=6).tolist() for _ in range(400)] + [[0.5] * 6] * 60 + [[0.0] * 6, [1.0]]
    odd = [None, [None] * 6, [math.nan] * 6, [math.inf] * 6]
    table = spark.createDataFrame([(i, v, "x") for i, v in enumerate(vectors + odd)], "vec_id long, embedding array<float>, score string")
    whole = metric_tree.whole_number_vectors(table)
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in metric_tree.largest_products(whole, whole.where("vec_id % 50 = 0"), 5).collect()}
    matrix = np.floor(256 * np.array([np.pad(np.float32(v), (0, 6 - len(v))) for v in vectors], dtype=float))
    for q in range(0, len(vectors), 50):
        products = matrix @ matrix[q]
        best = [i for i in np.lexsort((np.arange(len(vectors)), -products)) if i != q][:5]
        assert [got.pop((q, k + 1)) for k in range(5)] == [(i, int(products[i])) for i in best]
    assert not got
    alone = whole.where("vec_id = 0")
    assert metric_tree.largest_products(alone, alone, 5).count() == 0 == metric_tree.largest_products(whole.where("false"), whole, 5).count()


def test_lattice_sums_all_segmentations():
    pieces = ["▁", "▁a", "a", "b", "ab", "▁ab", "ba", "<0x63>"]
    lattice = lattice_scores.Lattice(pieces, np.arange(8.0), 10)
    for word in ("a", "abab", "baabba"):
        text, total = "▁" + word, 0.0
        for cuts in product([0, 1], repeat=len(text) - 1):
            at = [0, *[i + 1 for i, c in enumerate(cuts) if c], len(text)]
            parts = [text[i:j] for i, j in zip(at, at[1:])]
            if all(p in lattice.scores for p in parts):
                total += math.exp(sum(lattice.scores[p] for p in parts))
        assert lattice.log_probability(word) == pytest.approx(math.log(total) + lattice.stop)
    assert math.isfinite(lattice.log_probability("c" * 3000))


def test_text_scores(spark, monkeypatch):
    monkeypatch.setattr(lattice_scores, "COMMON_WORDS", 2)
    texts = [(1, "The cat the CAT sat", True), (2, None, True), (3, "the dog  sat\n", False), (4, "", False), (4, "", False), (5, "é\xa0é the", True)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, training boolean")
    rows = lattice_scores.score_texts(docs, "piece_bpe_32k.model").collect()
    counts = {"the": 3, "cat": 2, "sat": 1, "": 3, "é\xa0é": 1}
    total, kinds = sum(counts.values()), len(counts)
    for r in rows:
        text = next(t for i, t, _ in texts if i == r.doc_id)
        words = [w for w in (text or "").lower().replace("\n", " ").split(" ") if w] + [""]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts.get(w, 0) + 1) / (total + kinds + 1)) for w in words))
        assert -100 < r.score < 0
    assert len(rows) == len(texts)
    untrained = docs.where("not training")
    assert all(math.isfinite(r.score) for r in lattice_scores.score_texts(untrained, "piece_bpe_32k.model").collect())
    assert lattice_scores.score_texts(docs.where("false"), "piece_bpe_32k.model").count() == 0


def test_word_probabilities_sum_to_at_most_one(spark):
    docs = spark.createDataFrame([(1, "a b a c d", True)], "doc_id long, text string, training boolean")
    words = lattice_scores.count_words(docs)
    lattice = lattice_scores.fit_lattice(words, tokenizer_bytes("piece_bpe_32k.model"))
    scored = lattice_scores.score_words(words, lattice, {"tokens": 6, "types": 5, "once": 4, "twice": 1}).collect()
    assert 0.2 < sum(10 ** r.score for r in scored) <= 1


def test_pieces_follow_the_merges_and_decode(spark):

    model = tokenizer_bytes("piece_bpe_32k.model")
    codec, processor = piece_encoding.PieceCodec(model), SentencePieceProcessor(model_proto=model)
    known = {processor.id_to_piece(i): (processor.get_score(i), i) for i in range(259, processor.get_piece_size())}
    assert [processor.id_to_piece(i) for i in codec.encode("house")] == ["▁house"]
    for text in ("the", "hello", "a,b", "  two blanks", "unbelievable houses", "misinterpretation of temperatures"):
        parts = list("▁" + text.replace(" ", "▁"))
        while pairs := [(-known[a + b][0], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in known]:
            at = min(pairs)[1]
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        assert list(codec.encode(text)) == [known[x][1] for x in parts]
    texts = [None, "", " ", "  two  blanks \n\n x", "naïve 日本 😀x", "z" * 20_000, "the the"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    encoded = piece_encoding.encode_documents(docs, "piece_bpe_32k.model")
    assert all(r.round_trip and r.n_pieces == len(r.ids) for r in encoded.collect())
    assert {r.doc_id: r.text for r in piece_encoding.decode_documents(encoded, "piece_bpe_32k.model").collect()} == {i: t or "" for i, t in enumerate(texts)}


def test_piece_ids_equal_the_library(small_dir, monkeypatch):
    monkeypatch.setattr(piece_encoding, "REMEMBERED", 50)
    model = tokenizer_bytes("piece_bpe_32k.model")
    codec, library = piece_encoding.PieceCodec(model), SentencePieceProcessor(model_proto=model)
    texts = [r[0] or "" for r in pq.read_table(f"{small_dir}/documents.parquet", columns=["text"]).to_pandas().itertuples(index=False)]
    rng = random.Random(2)
    parts = [" ", "  ", "▁", "a", "th", "er", "ing", "the", "\n", "\t", "\0", "é", "日", "😀", "0", "'", "==", "--", "<s>", "<0x0A>"]
    texts += ["".join(rng.choices(parts, k=rng.randrange(1, 40))) for _ in range(3000)]
    texts += [c * n for c in " =a" for n in range(1, 80)]
    for text in texts:
        assert codec.encode(text).tolist() == library.encode(text), text[:100]
