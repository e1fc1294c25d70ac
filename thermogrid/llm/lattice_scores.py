"""Log-probability of texts under a word model that can spell every word from subword pieces.

A known word has a probability of its own, from its count in the training documents less a discount. The mass set aside that way goes to
spelling: the pieces of an existing vocabulary, weighted by how often they occur in the training words, form a lattice over the word, and the
forward recursion sums the probability of all its segmentations in log space. So unseen words get a true probability too.

Counts, piece weights and word scores cover all training documents and are kept as tables. Only the commonest words, a fixed number of them,
are handed to every task; the others are joined.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermogrid.llm.storage import stored, tokenizer_bytes

# Closes every text and counts as a word; no word is empty.
END = b""
# Commonest words known to every task. The rest of the vocabulary, however large, is joined.
COMMON_WORDS = 200_000
# Distinct words that a task counts before it hands the counts on.
COUNTED_AT_ONCE = 400_000
WORD_START = "▁"


def words_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space, A-Z in lower case, then the end."""
    words = (text or "").encode().lower().split()
    words.append(END)
    return words


def count_words(docs: DataFrame) -> DataFrame:
    """word, n: occurrences in the rows where `training` holds; 0 for words that only the other rows have."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, others = Counter(), set()
        for batch in batches:
            for text, training in zip(batch["text"], batch["training"]):
                (known if training else others).update(words_of(text))
                if len(known) + len(others) > COUNTED_AT_ONCE:
                    yield _rows(known, others)
                    known, others = Counter(), set()
        yield _rows(known, others)

    return docs.select("text", "training").mapInPandas(counted, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _rows(known: Counter, others: set) -> pd.DataFrame:
    others = others.difference(known)
    return pd.DataFrame({"word": [*known, *others], "n": [*known.values(), *[0] * len(others)]})


class Lattice:
    """Spelling of words from pieces: one that starts the word, then others until the stop."""

    def __init__(self, pieces: list[str], counts: np.ndarray, words: int):
        starts = np.array([p.startswith(WORD_START) for p in pieces])
        seen = counts + 0.5
        logs = np.where(starts, np.log(seen / seen[starts].sum()), np.log(seen / (seen[~starts].sum() + words + 1)))
        self.stop = math.log((words + 1) / (seen[~starts].sum() + words + 1))
        self.scores = dict(zip(pieces, logs.tolist()))
        self.longest = max(map(len, pieces))
        self.bytes = [self.scores.get(f"<0x{b:02X}>", float(logs.min())) for b in range(256)]

    def log_probability(self, word: str) -> float:
        """Natural log of the summed probability of all segmentations."""
        text, scores, longest, exp, log1p = WORD_START + word, self.scores, self.longest, math.exp, math.log1p
        forward = [0.0]
        for end in range(1, len(text) + 1):
            # A character that is no piece is spelled by its bytes.
            last = text[end - 1]
            total = -math.inf if last in scores else forward[end - 1] + sum(map(self.bytes.__getitem__, last.encode()))
            for start in range(max(0, end - longest), end):
                score = scores.get(text[start:end])
                if score is not None:
                    path = forward[start] + score
                    total = path + log1p(exp(total - path)) if path > total else total + log1p(exp(path - total))
            forward.append(total)
        return forward[-1] + self.stop


def fit_lattice(words: DataFrame, vocabulary: bytes) -> Lattice:
    """Weights of the vocabulary's pieces: how often they occur in the distinct training words. One number a piece is collected."""
    from sentencepiece import SentencePieceProcessor

    shared = words.sparkSession.sparkContext.broadcast(vocabulary)

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        processor = SentencePieceProcessor(model_proto=shared.value)
        counts = np.zeros(processor.get_piece_size(), dtype=np.int64)
        for batch in batches:
            encoded = processor.encode([w.decode() for w in batch["word"]], num_threads=1)
            counts += np.bincount(np.fromiter((i for ids in encoded for i in ids), dtype=np.int64), minlength=len(counts))
        used = np.flatnonzero(counts)
        yield pd.DataFrame({"piece": used, "n": counts[used]})

    training = words.where((F.col("n") > 0) & (F.length("word") > 0))
    processor = SentencePieceProcessor(model_proto=vocabulary)
    counts = np.zeros(processor.get_piece_size())
    for r in training.select("word").mapInPandas(pieces, "piece long, n long").groupBy("piece").agg(F.sum("n").alias("n")).collect():
        counts[r["piece"]] = r["n"]
    return Lattice([processor.id_to_piece(i) for i in range(len(counts))], counts, training.count())


def score_words(words: DataFrame, lattice: Lattice, totals: dict) -> DataFrame:
    """word, n, score (log10 of the probability)."""
    tokens, discount = max(1, totals["tokens"]), totals["once"] / max(1, totals["once"] + 2 * totals["twice"]) or 0.5
    spelled = discount * totals["types"] / tokens if totals["types"] else 1.0
    shared = words.sparkSession.sparkContext.broadcast(lattice)

    @F.pandas_udf("double")
    def scored(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, counts in batches:
            spelling = np.array([shared.value.log_probability(w.decode()) if w else -math.inf for w in texts], dtype=float)
            own = np.maximum(counts.to_numpy() - discount, 0) / tokens
            with np.errstate(divide="ignore"):
                yield pd.Series(np.logaddexp(np.log(own), math.log(spelled) + spelling) / math.log(10))

    # An end that training never saw (no training documents) is certain.
    return words.withColumn("score", F.when((F.length("word") == 0) & (F.col("n") == 0), 0.0).otherwise(scored("word", "n")))


def _common(words: DataFrame, most: int) -> pd.DataFrame:
    """The commonest words, at most `most`: all whose count is above a limit found from a histogram of counts."""
    level = F.floor(F.log2(F.col("n") + 1) * 8)
    kept, limit = 0, None
    for r in words.where("n > 0").groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        if (kept := kept + r["count"]) > most:
            break
        limit = r["level"]
    chosen = words.where((F.col("n") > 0) & (level >= limit)) if limit is not None else words.limit(0)
    return chosen.toPandas()


class _Places(dict):
    def __missing__(self, word: bytes) -> int:
        return -1


def score_texts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Score every whole text of `docs` (doc_id, text, training), learning from the rows where `training` holds.

    Returns one row per input row: doc_id, training, n_tokens, n_known (tokens seen in training), train_tokens, base_score (log10 under counts plus
    one) and score (log10 under the model). A null or empty text is its end alone.
    """
    words = stored(count_words(docs), "word-counts")
    totals = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count_if(F.col("n") > 0).alias("types"),
                       F.count_if(F.col("n") == 1).alias("once"), F.count_if(F.col("n") == 2).alias("twice")).first().asDict()
    scores = stored(score_words(words, fit_lattice(words, tokenizer_bytes(vocabulary)), totals), "word-scores")
    room = totals["tokens"] + totals["types"] + 1
    common = _common(scores, COMMON_WORDS)
    table = docs.sparkSession.sparkContext.broadcast((
        list(common["word"]), np.log10((common["n"].to_numpy(dtype=float) + 1) / room), common["score"].to_numpy(dtype=float)))

    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, base, score = table.value
        places = _Places(zip(known, range(len(known))))
        for batch in batches:
            rows = []
            for text in batch["text"]:
                found = words_of(text)
                at = np.fromiter(map(places.__getitem__, found), dtype=np.int64, count=len(found))
                hits = at[at >= 0]
                rows.append((len(found), len(hits), base[hits].sum(), score[hits].sum(), [found[i] for i in np.flatnonzero(at < 0)]))
            sums = pd.DataFrame(rows, columns=["n_tokens", "n_known", "base_score", "score", "rare"])
            yield pd.concat([batch[["doc_id", "training"]].reset_index(drop=True), sums], axis=1)

    kind = docs.schema["doc_id"].dataType.simpleString()
    partial = docs.select("doc_id", "training", "text").mapInPandas(
        summed, f"doc_id {kind}, training boolean, n_tokens long, n_known long, base_score double, score double, rare array<binary>")
    partial = stored(partial.withColumn("row", F.monotonically_increasing_id()), "common-word-sums")
    rare = partial.select("row", F.explode("rare").alias("word")).join(scores, "word").select(
        "row", (F.col("n") > 0).cast("long").alias("n_known"), F.log10((F.col("n") + 1) / F.lit(room)).alias("base_score"), "score")
    rare = rare.groupBy("row").agg(*[F.sum(c).alias(f"rare_{c}") for c in ("n_known", "base_score", "score")])
    both = lambda c: (F.col(c) + F.coalesce(f"rare_{c}", F.lit(0))).alias(c)
    return partial.drop("rare").join(rare, "row", "left").select(
        "doc_id", "training", "n_tokens", both("n_known"), F.lit(totals["tokens"]).cast("long").alias("train_tokens"), both("base_score"), both("score"))
