"""Toxicity scores: boosted trees over a few dense features of a text, calibrated by isotonic regression.

The features are densities of a lexicon learned from labelled texts, how often its words stand near a second person, capital
letters, exclamation, and words of the lexicon written with substituted characters. Model and lexicon are fitted on a bounded
sample of the labelled rows; every document is then scored in one pass without a shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermogrid.llm.storage import stored

# About so many labelled texts are used, chosen by a hash of their id: half for the lexicon, the rest for trees and calibration.
SAMPLE = 12_000
LEXICON_SIZE = 400
# The lexicon holds the first letters of words, which stand for all their forms.
STEM = 4
# A lexicon word is so many times as common in toxic texts as in the others; so many occurrences count in one text.
LEXICON_RATIO, COUNTED_PER_TEXT = 6.0, 4
TREES, DEPTH, SEED = 10, 3, 7

WORD = re.compile(r"[^\W\d_]+")
SECOND_PERSON = frozenset("you your yours yourself u ur du dich dir dein deine ihr euch tu te toi ton ta tes vous votre vos "
                          "tú ti tus usted ustedes vosotros".split())
NEAR = 5
# Characters that stand in for letters, and those put between letters.
STAND_IN = str.maketrans("013457@$!|", "oieastasil", "*._-")
DISGUISED = re.compile(r"[^\W\d_][0-9@$!|*._-]+[^\W\d_]")
FEATURES = ["lexicon_density", "lexicon_hits", "lexicon_words", "near_second_person", "capitals", "exclamation", "obfuscation"]


def features(text: str | None, lexicon: frozenset[str]) -> tuple[float, ...]:
    """The values named in FEATURES; 0 for a null or empty text."""
    text = text or ""
    lower = text.lower()
    words = WORD.findall(lower)
    per_word, per_char = 100 / max(1, len(words)), 1 / max(1, len(text))
    stems = [w[:STEM] for w in words]
    found = lexicon.intersection(stems)
    hits = [i for i, stem in enumerate(stems) if stem in found] if found else []
    near = sum(not SECOND_PERSON.isdisjoint(words[max(0, i - NEAR):i + NEAR + 1]) for i in hits)
    disguised = 0
    if DISGUISED.search(lower):
        for token in lower.split():
            if DISGUISED.search(token):
                plain = token.strip(".,;:!?\"'").translate(STAND_IN)
                disguised += plain[:STEM] in lexicon and token[:STEM] not in lexicon
    capitals = sum(map(text.count, "ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    return (len(hits) * per_word, float(len(hits)), float(len(found)), near / max(1, len(hits)), capitals * per_char,
            (text.count("!") + text.count("?")) * per_char, disguised * per_word)


def feature_column(lexicon: frozenset[str]) -> Column:
    @F.pandas_udf("array<double>")
    def measured(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([features(t, lexicon) for t in texts], dtype=object)

    return measured("text")


def learn_lexicon(texts: DataFrame) -> frozenset[str]:
    """Up to LEXICON_SIZE word beginnings typical of texts with toxic = 1. The counts are made on the executors."""
    totals = {r["toxic"]: r["n"] for r in texts.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    stems = F.transform(F.split(F.lower("text"), r"[^\p{L}]+"), lambda w: F.substring(w, 1, STEM))
    words = texts.select("doc_id", "toxic", F.explode(stems).alias("word")).where("word != ''")
    counted = words.groupBy("doc_id", "toxic", "word").agg(F.least(F.count("*"), F.lit(COUNTED_PER_TEXT)).alias("times"))
    share = lambda label, total: (F.coalesce(F.sum(F.when(F.col("toxic") == label, F.col("times"))), F.lit(0)) + 0.5) / (total + 1)
    rated = counted.groupBy("word").agg(F.count_if(F.col("toxic") == 1).alias("n"), share(1, toxic).alias("in_toxic"), share(0, clean).alias("in_clean"))
    typical = rated.where((F.col("n") >= max(3, toxic // 100)) & (F.col("in_toxic") >= LEXICON_RATIO * F.col("in_clean")))
    return frozenset(r["word"] for r in typical.orderBy(F.desc(F.col("in_toxic") - F.col("in_clean")), "word").limit(LEXICON_SIZE).collect())


class ToxicityModel:
    """Lexicon, trees and calibration. Without examples of both labels, the score is the share of toxic ones."""

    def __init__(self, lexicon: frozenset[str], trees=None, calibration=None, constant: float = 0.0):
        self.lexicon, self.trees, self.calibration, self.constant = lexicon, trees, calibration, constant

    def scored(self, docs: DataFrame, column: str = "score") -> DataFrame:
        """`docs` with the calibrated score (0 to 1) in `column`; all other columns stay, whatever their names."""
        if self.trees is None:
            return docs.withColumn(column, F.lit(self.constant))
        # The document travels in one column, so its own names cannot clash with the model's.
        held = docs.select(F.struct(*[c for c in docs.columns if c != column]).alias("_doc"), array_to_vector(feature_column(self.lexicon)).alias("_features"))
        raw = self.trees.transform(held).withColumn("_margin", vector_to_array("_probability")[1])
        scored = self.calibration.transform(raw)
        return scored.select("_doc.*", F.greatest(F.lit(0.0), F.least(F.lit(1.0), "_calibrated")).alias(column))

    def keep_below(self, docs: DataFrame, limit: float) -> DataFrame:
        """The rows of `docs` that score less than `limit`, with their own columns."""
        return self.scored(docs, "_toxicity").where(F.col("_toxicity") < limit).select(*docs.columns)


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityModel:
    """Fit on about `sample` of the rows of `labels` (doc_id, toxic); equal texts count once, null labels not at all."""
    labels = labels.where("toxic is not null").select("doc_id", "toxic").dropDuplicates(["doc_id"])
    rate = min(1.0, sample / max(1, labels.count()))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(1_000_000)) < int(rate * 1_000_000))
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").where("text is not null")
    part = F.pmod(F.xxhash64("text"), F.lit(10))
    texts = stored(texts.withColumn("part", part).dropDuplicates(["text"]), "labelled-texts")
    lexicon = learn_lexicon(texts.where("part < 5"))
    rows = texts.where("part >= 5").select("part", F.col("toxic").cast("double").alias("label"), array_to_vector(feature_column(lexicon)).alias("_features"))
    rows = stored(rows.coalesce(4), "toxicity-features")
    trained, rest = rows.where("part < 8"), rows.where("part >= 8")
    seen = trained.agg(F.count("*").alias("n"), F.avg("label").alias("toxic")).first()
    if not seen["n"] or seen["toxic"] in (0.0, 1.0) or rest.isEmpty():
        return ToxicityModel(lexicon, constant=float(seen["toxic"] or 0.0))
    learner = GBTClassifier(featuresCol="_features", labelCol="label", predictionCol="_prediction", maxIter=TREES, maxDepth=DEPTH, seed=SEED)
    trees = learner.setRawPredictionCol("_raw").setProbabilityCol("_probability").fit(trained)
    margins = trees.transform(rest).select("label", vector_to_array("_probability")[1].alias("_margin"))
    calibration = IsotonicRegression(featuresCol="_margin", labelCol="label", predictionCol="_calibrated").fit(margins)
    return ToxicityModel(lexicon, trees, calibration)
