"""Collocations: word sequences that stand together more often than their parts would by chance, per language.

Frequent phrases are found by partitioning. The corpus is dealt into a fixed number of shards, and each is mined completely: all its
phrases that reach the least count divided by the number of shards. A phrase that is frequent in the whole corpus is so in at least one
shard, so the union of what the shards found misses none. All those candidates are then counted exactly in the whole corpus.

A shard may be of any size: its tasks count by hash, and Spark adds the counts up. Longer phrases are only counted where their parts
are in the union already. That union is kept as bits at hashed places, of one size whatever the corpus; a place taken by chance costs
some counting and changes no result, since the last count goes by the phrases themselves.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermogrid.llm.storage import stored
from thermogrid.operators.joins import broadcast_if_small

LONGEST = 5
LEAST = 100
TOP = 2000
SHARD_BITS = 4
SHARDS = 1 << SHARD_BITS
# Bits of the union of locally frequent phrases, for each of its parts: 16 MB.
PLACE_BITS = 27
# Hashes that a task holds before it adds up equal ones.
HELD = 4_000_000

# Everything that ends a piece of text becomes this byte, which occurs in no UTF-8 text.
_BREAK = b"\xff"
_PIECES = bytes.maketrans(b".,;:!?\n\x0b\x0c\r", _BREAK * 10)
_M1, _M2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def words_of(texts: list[str | None]) -> list[bytes]:
    """Words of all texts in order, A-Z as a-z, with a break wherever no phrase may reach across."""
    return _BREAK.join((t or "").encode().lower() for t in texts).translate(_PIECES).replace(_BREAK, b" \xff ").split()


class Runs:
    """Hashes of the word sequences that start at each place of `words`, and whether they keep within a piece."""

    def __init__(self, language: str, words: list[bytes]):
        plain = np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
        inside = plain != np.uint64(xxhash.xxh3_64_intdigest(_BREAK))
        self.hashes, self.inside = [plain ^ np.uint64(xxhash.xxh3_64_intdigest(language))], [inside]
        for n in range(1, LONGEST):
            size = max(0, len(words) - n)
            mixed = self.hashes[-1][:size] * _M1
            mixed = (mixed ^ (mixed >> np.uint64(32))) * _M2
            self.hashes.append((mixed ^ (mixed >> np.uint64(29))) + plain[n:])
            self.inside.append(self.inside[-1][:size] & inside[n:])


class Places:
    """A set of hashes as bits; it holds all that were put in, and some others."""

    def __init__(self, words: np.ndarray, bits: np.ndarray):
        self.bits = np.zeros(1 << (PLACE_BITS - 6), dtype=np.uint64)
        self.bits[words] = bits.view(np.uint64)

    def hold(self, hashes: np.ndarray) -> np.ndarray:
        place = hashes >> np.uint64(64 - PLACE_BITS)
        return (self.bits[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)


def possible(runs: Runs, known: dict[int, Places], length: int) -> np.ndarray:
    """Where phrases of `length` words start whose parts of the longest known length below it are all in the union."""
    found = runs.inside[length - 1].copy()
    part = max((n for n in known if n < length), default=0)
    if part:
        held = known[part].hold(runs.hashes[part - 1]) & runs.inside[part - 1]
        for shift in range(length - part + 1):
            found &= held[shift:shift + len(found)]
    return found


def _by_language(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[str, list[bytes]]]:
    for batch in batches:
        for language, rows in batch.groupby("lang", sort=False):
            yield language, words_of(rows["text"].tolist())


def _counted(hashes: list[np.ndarray]) -> pd.DataFrame:
    key, n = np.unique(np.concatenate(hashes), return_counts=True)
    return pd.DataFrame({"key": key.view(np.int64), "n": n})


def locally_frequent(texts: DataFrame, lengths: list[int], known: dict[int, Places], least: int) -> Places:
    """Phrases of these lengths that are frequent enough in one of the shards."""
    shared = texts.sparkSession.sparkContext.broadcast(known)

    def local_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard, held, size = np.uint64(TaskContext.get().partitionId() % SHARDS), [], 0
        for language, words in _by_language(batches):
            runs = Runs(language, words)
            for length in lengths:
                hashes = runs.hashes[length - 1][possible(runs, shared.value, length)]
                held.append(hashes >> np.uint64(SHARD_BITS) << np.uint64(SHARD_BITS) | shard)
                size += len(hashes)
            if size >= HELD:
                yield _counted(held)
                held, size = [], 0
        if held:
            yield _counted(held)

    counts = texts.mapInPandas(local_counts, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    frequent = counts.where(F.col("n") > (least - 1) // SHARDS)
    place = F.shiftrightunsigned("key", 64 - PLACE_BITS)
    bits = frequent.groupBy(F.shiftright(place, 6).alias("word")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(key, {64 - PLACE_BITS}) % 64 as int))")).alias("bits"))
    table = bits.toArrow()
    return Places(table["word"].to_numpy(), table["bits"].to_numpy())


def _rows(language: str, found: list[str], length: int, n: np.ndarray | list[int]) -> pd.DataFrame:
    return pd.DataFrame({"lang": pd.Series([language] * len(found), dtype=object), "phrase": pd.Series(found, dtype=object), "length": length, "n": n})


def phrase_counts(texts: DataFrame, candidates: dict[int, Places]) -> DataFrame:
    """lang, phrase, length and n: exact counts of all words and candidate phrases; a row of length 0 counts all words of a language."""
    shared = texts.sparkSession.sparkContext.broadcast(candidates)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for language, words in _by_language(batches):
            runs = Runs(language, words)
            yield _rows(language, [""], 0, [int(runs.inside[0].sum())])
            for length in range(1, LONGEST + 1):
                at = np.flatnonzero(possible(runs, shared.value, length))
                hashes = runs.hashes[length - 1][at]
                if length in shared.value:
                    held = shared.value[length].hold(hashes)
                    at, hashes = at[held], hashes[held]
                _, first, n = np.unique(hashes, return_index=True, return_counts=True)
                yield _rows(language, [b" ".join(words[i:i + length]).decode() for i in at[first]], length, n)

    counted = texts.mapInPandas(count, "lang string, phrase string, length int, n long")
    return counted.groupBy("lang", "phrase", "length").agg(F.sum("n").alias("n"))


def frequent_phrases(texts: DataFrame, least: int = LEAST) -> DataFrame:
    """lang, phrase, length (1 to 5 words) and n of all that occur `least` times, and a row of length 0 with all words of each language."""
    known: dict[int, Places] = {}
    for lengths in ([2], [3], [4, 5]):
        known |= dict.fromkeys(lengths, locally_frequent(texts, lengths, known, least))
    return phrase_counts(texts, known).where((F.col("length") == 0) | (F.col("n") >= least))


def _exact(column: str) -> Column:
    return F.col(column).cast("decimal(19,0)")


def scored_phrases(counts: DataFrame) -> DataFrame:
    """lang, phrase, length, a, l, r, n and score of each phrase in `counts` (as from `frequent_phrases`), by its weakest cut into two parts.

    a, l, r and n count the phrase, its parts and all words; score is 1000 * a * n / (l * r), rounded down, in exact arithmetic.
    """
    totals = counts.where("length = 0").select("lang", F.col("n").alias("total"))
    words = F.split("phrase", " ")
    cut = F.explode(F.transform(F.sequence(F.lit(1), F.col("length") - 1), lambda k: F.struct(
        k.alias("k"), F.array_join(F.slice(words, F.lit(1), k), " ").alias("first"), F.array_join(F.slice(words, k + 1, F.col("length")), " ").alias("rest"))))
    cuts = counts.where("length > 1").select("lang", "phrase", "length", F.col("n").alias("a"), cut.alias("cut")).select("lang", "phrase", "length", "a", "cut.*")
    parts = counts.where("length > 0")
    left, right = (broadcast_if_small(parts.select("lang", F.col("phrase").alias(part), F.col("n").alias(count))) for part, count in (("first", "l"), ("rest", "r")))
    rated = cuts.join(left, ["lang", "first"]).join(right, ["lang", "rest"]).join(broadcast_if_small(totals), "lang")
    rated = rated.withColumn("above", F.lit(1000).cast("decimal(4,0)") * _exact("a") * _exact("total")).withColumn("below", _exact("l") * _exact("r"))
    weakest = rated.groupBy("lang", "phrase", "length").agg(F.min(F.struct(F.expr("above div below").alias("score"), "k", "a", "l", "r", "total")).alias("c"))
    return weakest.select("lang", "phrase", "length", "c.a", "c.l", "c.r", F.col("c.total").alias("n"), "c.score")


def without_fragments(phrases: DataFrame) -> DataFrame:
    """`phrases` without those that only ever occur inside one longer phrase.

    Looking one word further is enough: what lies between a phrase and a longer one of equal count has that count too.
    """
    words = F.split("phrase", " ")
    inner = F.explode(F.array(*[F.array_join(F.slice(words, F.lit(start), F.col("length") - 1), " ") for start in (1, 2)]))
    around = phrases.where("length > 2").select("lang", inner.alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("_around"))
    return phrases.join(broadcast_if_small(around), ["lang", "phrase"], "left").where("_around is null or _around < a").drop("_around")


def collocations(docs: DataFrame, least: int = LEAST, top: int = TOP) -> DataFrame:
    """lang, rank, phrase, a, l, r, n, score: the `top` phrases of each language, by score, then a (both falling), then phrase.

    Phrases have 2 to 5 words, occur `least` times at least and lie within one piece of text between punctuation marks or line ends. A null
    text has no words; documents without a language count as `und`. Repeated rows count as often as they occur.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    phrases = without_fragments(scored_phrases(stored(frequent_phrases(texts, least), "frequent-phrases")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = phrases.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
