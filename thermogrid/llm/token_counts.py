"""Exact token counts of documents under a byte-level BPE tokenizer, without merging the common words.

Most pre-tokens of running text ("␣the", "␣house", ",") are vocabulary entries that encode as exactly one token. That is
proved once for every vocabulary string with the tokenizer itself; such pre-tokens are then counted by a dictionary
look-up, and only the others go through the merges (once per distinct string and worker).
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thermogrid.llm.storage import tokenizer_bytes

# Pre-token pattern of the byte-level tokenizer family, for any text.
PRE_TOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# The same for texts whose characters are all below U+0100, with its letters, digits and white space spelled out.
_LETTER, _DIGIT, _SPACE = "A-Za-zªµºÀ-ÖØ-öø-ÿ", "0-9²³¹¼½¾", "\\t-\\r \\x85\\xa0"
PRE_TOKEN_LATIN = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{_LETTER}]+| ?[{_DIGIT}]+| ?[^{_SPACE}{_LETTER}{_DIGIT}]+"
                             rf"|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
# From this character on, the pattern library and tokenizers may follow different Unicode versions.
FIRST_UNSURE = regex.compile(r"[԰-֏ࡰ-೿₀-₟Ꟁ-꯿\U00010000-\U0010FFFF]")
# Distinct strings whose count a worker remembers; later ones are merged each time they occur.
REMEMBERED = 600_000


class _Merged(dict):
    """Token count by pre-token; a missing one is merged by the tokenizer."""

    def __init__(self, tokenizer):
        super().__init__()
        self.tokenizer = tokenizer

    def __missing__(self, pre_token: str) -> int:
        word = pre_token[1:] if pre_token[0] == " " else pre_token
        if word.isascii() and word.isalpha():  # needs no splitting; a leading blank is the symbol Ġ to the merges
            n = len(self.tokenizer.model.tokenize("Ġ" * (word != pre_token) + word))
        else:
            n = len(self.tokenizer.encode(pre_token, add_special_tokens=False).ids)
        if len(self) < REMEMBERED:
            self[pre_token] = n
        return n


class TokenCounter:
    """Counts tokens as the tokenizer of the given JSON description yields them, special strings included."""

    def __init__(self, description: bytes):
        self.description = description
        self._counts = None

    def __getstate__(self):
        return {"description": self.description, "_counts": None}

    def _load(self) -> None:
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(self.description.decode())
        added = [t["content"] for t in json.loads(self.description)["added_tokens"]]
        self._special = re.compile("|".join(map(re.escape, sorted(added, key=len, reverse=True))) or r"(?!)")
        counts = _Merged(self._tokenizer)
        counts.update(dict.fromkeys(self.whole_tokens(), 1))
        self._counts = counts

    def whole_tokens(self) -> list[str]:
        """Vocabulary strings that are one pre-token and encode as exactly their own token."""
        vocabulary = self._tokenizer.get_vocab(with_added_tokens=False)
        ids = sorted(vocabulary.values())
        strings = self._tokenizer.decode_batch([[i] for i in ids], skip_special_tokens=False)
        encoded = self._tokenizer.encode_batch(strings, add_special_tokens=False)
        return [s for i, s, e in zip(ids, strings, encoded) if e.ids == [i] and PRE_TOKEN.fullmatch(s)]

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        if self._counts is None:
            self._load()
        try:
            text.encode("latin-1")
            pattern = PRE_TOKEN_LATIN
        except UnicodeEncodeError:
            if FIRST_UNSURE.search(text):
                return len(self._tokenizer.encode(text, add_special_tokens=False).ids)
            pattern = PRE_TOKEN
        parts = self._special.split(text)
        return len(parts) - 1 + sum(sum(map(self._counts.__getitem__, pattern.findall(part))) for part in parts)


def count_tokens(docs: DataFrame, tokenizer: str, column: str = "n_tokens") -> DataFrame:
    """`docs` with the token count of `text` in `column` (an existing column of that name is replaced).

    A null or empty text has 0 tokens. Map-only: no shuffle, memory bounded by one batch and the remembered strings.
    """
    counter = docs.sparkSession.sparkContext.broadcast(TokenCounter(tokenizer_bytes(tokenizer)))

    @F.pandas_udf(T.LongType())
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([counter.value.count(t) for t in texts], dtype="int64")

    return docs.withColumn(column, tokens("text"))


def token_count_report(docs: DataFrame, tokenizer: str, limit: int = 1024) -> DataFrame:
    """Per document: UTF-8 bytes, tokens, and whether the tokens exceed a context of `limit`."""
    counted = count_tokens(docs.select("doc_id", "text"), tokenizer)
    return counted.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                          "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
