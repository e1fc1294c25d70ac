"""Quality rules whose cutoffs are proven on labelled documents to reject hardly any good one.

Every rule compares one ratio of a document (symbols, repeated lines, repeated passages, capitals, word length) with a
cutoff. The candidates of a rule are tried from lenient to strict in each stratum (language). A candidate passes while
an exact binomial test on the labelled good documents shows that it falsely rejects less than the allowed share; the
first failure ends the row, and the strictest cutoff that passed is used. Testing in a fixed order costs no correction
within a rule; across rules and strata the error level is divided (Bonferroni), so all guarantees hold together.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from operator import or_

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermogrid.llm.storage import stored

SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b"\t\n\x0b\x0c\r "
WINDOW = 8
# Hard limits, whatever the labels say.
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

_SHARES = [0.8, 0.6, 0.5, 0.4, 0.3, 0.25, 0.2, 0.15, 0.1, 0.07, 0.05, 0.03]
# The counts whose ratio each rule limits, and its candidate cutoffs from lenient to strict.
RULES = {
    "symbols": ("n_symbols", "word_chars", _SHARES),
    "duplicate_lines": ("n_dup_lines", "n_lines", _SHARES),
    "repeated_words": ("n_repeat_words", "n_words", _SHARES),
    "capitals": ("n_capitals", "word_chars", _SHARES),
    "long_words": ("word_chars", "n_words", [60.0, 40.0, 30.0, 25.0, 20.0, 16.0, 14.0, 12.0, 10.0]),
}
# It is proven that one rule rejects good documents less often than this, which takes about 300 labelled good texts in a stratum. All such
# statements together fail with at most the probability ERROR_LEVEL.
FALSE_REJECTION = 0.02
ERROR_LEVEL = 0.05
# Where there are more labels than the proof needs, a cutoff also has to reject no more of them than this share.
SEEN_REJECTION = 0.005

STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals"]
_CAPITALS = bytes(range(65, 91))


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words lying in a run of `window` words that occurs twice or more in the text, the first occurrence included.

    Runs are compared by a 64-bit hash of their words, so time and memory follow the length of the text.
    """
    n = len(words) - window + 1
    if n < 2:
        return 0
    hashed = np.fromiter(map(hash, words), dtype=np.int64, count=len(words)).view(np.uint64)
    runs = np.zeros(n, dtype=np.uint64)
    for i in range(window):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + hashed[i:i + n]
    order = np.sort(runs)
    twice = order[1:][order[1:] == order[:-1]]
    if not len(twice):
        return 0
    starts = np.isin(runs, twice)
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    edges[:n] += starts
    edges[window:window + n] -= starts
    return int(np.count_nonzero(np.cumsum(edges)))


def text_statistics(text: str | None) -> tuple[int, ...]:
    """The counts named in STATISTICS; words are runs without ASCII white space."""
    raw = (text or "").encode()
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    blanks = len(raw) - len(raw.translate(None, WHITE_SPACE))
    return (len(words), len(text or "") - blanks, len(raw) - len(raw.translate(None, SYMBOLS)), len(lines) - len(set(lines)),
            repeated_words(words), len(lines), len(raw) - len(raw.translate(None, _CAPITALS)))


def statistics(text: str) -> Column:
    """The statistics of a text column, as one struct."""

    @F.pandas_udf(", ".join(f"{name} long" for name in STATISTICS))
    def measured(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([text_statistics(t) for t in texts], columns=STATISTICS, dtype="int64")

    # A filter on the result would otherwise measure each text a second time.
    return measured.asNondeterministic()(text)


def binomial_below(k: int, n: int, p: float) -> float:
    """P(X <= k) for X of n trials with probability p, summed from the term at k downwards."""
    if k >= n:
        return 1.0
    if k < 0:
        return 0.0
    term = math.exp(math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1) + k * math.log(p) + (n - k) * math.log1p(-p))
    total, i = term, k
    while i and term > total * 1e-17:
        term *= i * (1 - p) / ((n - i + 1) * p)
        total, i = total + term, i - 1
    return min(total, 1.0)


def proven_cutoffs(rejected: dict[tuple[str, str], list[int]], good: dict[str, int], share: float = FALSE_REJECTION,
                   level: float = ERROR_LEVEL) -> dict[tuple[str, str], float]:
    """Strictest proven cutoff by (stratum, rule). `rejected`: good documents over each candidate cutoff in turn."""
    found = {}
    for (stratum, rule), counts in rejected.items():
        for cutoff, k in zip(RULES[rule][2], counts):
            if k > SEEN_REJECTION * good[stratum] or binomial_below(k, good[stratum], share) > level / (len(RULES) * len(good)):
                break
            found[stratum, rule] = cutoff
    return found


def fit_cutoffs(measured: DataFrame, labels: DataFrame) -> DataFrame:
    """Cutoffs by stratum: one row per language, one column per rule (null: nothing proven, so nothing is rejected).

    `measured` has doc_id, stratum, text_hash and the statistics. Only counts per stratum reach the driver. Copies of one
    text count once, as they are no independent evidence.
    """
    good = labels.where("quality = 1").select("doc_id").distinct()
    evidence = measured.join(good, "doc_id", "left_semi").dropDuplicates(["text_hash"])
    over = [F.count_if(F.try_divide(part, whole) > c).alias(f"{rule} {i}") for rule, (part, whole, cutoffs) in RULES.items() for i, c in enumerate(cutoffs)]
    rows = evidence.groupBy("stratum").agg(F.count("*").alias("n"), *over).collect()
    rejected = {(r["stratum"], rule): [r[f"{rule} {i}"] for i in range(len(cutoffs))] for r in rows for rule, (_, _, cutoffs) in RULES.items()}
    found = proven_cutoffs(rejected, {r["stratum"]: r["n"] for r in rows})
    return measured.sparkSession.createDataFrame(
        [(r["stratum"], *(found.get((r["stratum"], rule)) for rule in RULES)) for r in rows],
        ", ".join(["stratum string", *(f"max_{rule} double" for rule in RULES)]))


def measure(docs: DataFrame) -> DataFrame:
    """doc_id, stratum, text_hash and the statistics of every whole text. A null text has no words."""
    return (docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("stratum"), F.xxhash64("text").alias("text_hash"),
                        statistics("text").alias("s")).select("doc_id", "stratum", "text_hash", "s.*"))


def _fails_limits() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def _fails_rules() -> Column:
    """Whether a ratio exceeds the cutoff beside it; a missing cutoff or ratio rejects nothing."""
    over = [F.coalesce(F.try_divide(part, whole) > F.col(f"max_{rule}"), F.lit(False)) for rule, (part, whole, _) in RULES.items()]
    return reduce(or_, over)


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics and verdict per document. An empty text fails; with no labels only the hard limits reject.

    The texts are read once; the statistics (a few numbers a document) are stored, and cutoffs and verdicts come from them.
    """
    measured = stored(measure(docs), "text-statistics")
    judged = measured.join(F.broadcast(fit_cutoffs(measured, labels)), "stratum", "left")
    return judged.select("doc_id", *STATISTICS, _fails_limits().alias("base_failed"), (~_fails_limits() & ~_fails_rules()).alias("kept"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass, with all their columns. The texts are measured once for the cutoffs and again while
    filtering, which moves no text between executors."""
    cutoffs = fit_cutoffs(measure(docs), labels)
    measured = docs.select(F.struct(*docs.columns).alias("_doc"), F.coalesce("lang", F.lit("")).alias("stratum"), statistics("text").alias("_s"))
    judged = measured.join(F.broadcast(cutoffs), "stratum", "left").select("_doc", "_s.*", *cutoffs.columns[1:])
    return judged.where(~_fails_limits() & ~_fails_rules()).select("_doc.*")
