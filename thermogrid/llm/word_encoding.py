"""Byte-pair encoding of whole documents through a table of distinct words, and decoding through a table of pieces.

For a tokenizer that drops white space, a text's ids are those of its words, one after another. Spark splits all texts and counts
the distinct words; each of them that occurs again is encoded once, and its ids are joined back to every place where it stands. The
table of words travels to every task, so it has a fixed largest size: it keeps the most frequent words. The others, most of which
occur once or twice in the whole corpus, are encoded where they stand; moving them to a join and back would move every document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermogrid.llm.packing import WordEncoder
from thermogrid.llm.storage import stored, tokenizer_bytes

# Most words of the table that every task gets, and the longest of them in characters.
TABLE_WORDS, TABLE_LENGTH = 200_000, 64
# Counts are compared on a scale of so many steps for each doubling.
STEPS = 8


def _words(text: Column) -> Column:
    return F.split(F.translate(text, "\n", " "), " ")


def distinct_words(docs: DataFrame) -> DataFrame:
    """word, n: how often each word that occurs more than once stands in `docs`."""
    words = docs.select(F.explode(_words(F.col("text"))).alias("word")).where(F.length("word").between(1, TABLE_LENGTH))
    return words.groupBy("word").agg(F.count("*").alias("n")).where("n > 1")


def most_frequent(words: DataFrame, most: int) -> DataFrame:
    """At most `most` of the `words`, and none that is clearly rarer than one left out.

    Found from how many words have each order of frequency, so no task sorts them.
    """
    step = F.floor(STEPS * F.log2("n"))
    sizes = {r.step: r.size for r in words.groupBy(step.alias("step")).agg(F.count("*").alias("size")).collect()}
    least, taken = float("inf"), 0
    for at in sorted(sizes, reverse=True):
        taken += sizes[at]
        if taken > most:
            break
        least = at
    return words.where(step >= F.lit(least))


def word_table(docs: DataFrame, tokenizer: bytes, most: int = TABLE_WORDS) -> dict[str, bytes]:
    """Ids (little-endian unsigned 32-bit) by word, for at most `most` words of `docs`."""
    encoder = WordEncoder(tokenizer)

    def encoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"word": batch["word"], "ids": [encoder.encode(w) for w in batch["word"]]})

    chosen = most_frequent(stored(distinct_words(docs), "distinct-words"), most)
    table = chosen.select("word").mapInPandas(encoded, "word string, ids binary").toArrow()
    return dict(zip(table["word"].to_pylist(), table["ids"].to_pylist()))


def encode_documents(docs: DataFrame, tokenizer: str, most: int = TABLE_WORDS) -> DataFrame:
    """`docs` with `ids` (binary, little-endian unsigned 32-bit) of each whole text, without added special tokens.

    `tokenizer` is a file of the tokenizers library whose tokens never reach across white space. A null or empty text has no ids; repeated
    rows stay; a column named `ids` is replaced.
    """
    description = tokenizer_bytes(tokenizer)
    shared = docs.sparkSession.sparkContext.broadcast((word_table(docs, description, most), WordEncoder(description)))

    @F.pandas_udf("binary")
    def joined(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table, encoder = shared.value

        def ids(word: str) -> bytes:
            found = table.get(word)
            return encoder.encode(word) if found is None else found

        for texts in batches:
            yield pd.Series([b"".join(map(ids, (t or "").replace("\n", " ").split(" "))) for t in texts], dtype=object)

    return docs.withColumn("ids", joined("text"))


def pieces(tokenizer: bytes) -> np.ndarray:
    """The vocabulary's strings by id, special tokens included."""
    from tokenizers import Tokenizer

    by_string = Tokenizer.from_str(tokenizer.decode()).get_vocab(with_added_tokens=True)
    found = np.full(max(by_string.values()) + 1, None, dtype=object)
    for piece, i in by_string.items():
        found[i] = piece
    return found


def decode_documents(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """`encoded` with `decoded`: the piece of each id, joined by blanks, as the library decodes for a tokenizer without a decoder."""
    table = encoded.sparkSession.sparkContext.broadcast(pieces(tokenizer_bytes(tokenizer)))

    @F.pandas_udf("string")
    def decoded(ids: pd.Series) -> pd.Series:
        return pd.Series([" ".join(table.value[np.frombuffer(i, dtype="<u4")]) for i in ids], dtype=object)

    return encoded.withColumn("decoded", decoded("ids"))
