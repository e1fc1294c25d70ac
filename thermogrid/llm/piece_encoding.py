"""SentencePiece encoding and decoding of whole texts.

An Aho-Corasick automaton over all pieces finds, in one pass, every piece that ends at a position. Each position keeps one best last
piece of the text before it. The scores of the model are merge ranks, no probabilities, so sums of them say nothing. What ranks a
candidate is whether it may follow the piece kept at the place where it starts: it may if merging the text of the two, best rank
first, gives exactly these two. Merges on either side of a boundary don't see each other until one crosses it, so what holds
for all neighbours holds for the text, and one candidate qualifies at each position. Characters that no piece covers are spelled as bytes.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from thermogrid.llm.storage import tokenizer_bytes

BLANK = "▁"
# Words and pairs of pieces whose results a worker remembers at once, and as many earlier ones.
REMEMBERED = 200_000
# Longer words are rarely seen twice, and would take much memory.
LONGEST_REMEMBERED = 40


class _Remembered(dict):
    """Results of a function by its argument. When there are too many, those not asked for again are forgotten."""

    def __init__(self, function: Callable):
        super().__init__()
        self.function, self.earlier = function, {}

    def __missing__(self, key):
        found = self.earlier.get(key)
        if found is None:
            found = self.function(key)
        if len(key) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED:
                self.earlier = dict(self)
                self.clear()
            self[key] = found
        return found


class PieceCodec:
    """Encodes and decodes with the pieces of a SentencePiece model file that holds merge ranks and byte pieces."""

    def __init__(self, model: bytes):
        self.model = model
        self._processor = None

    def __getstate__(self):
        return {"model": self.model, "_processor": None}

    def _load(self) -> None:
        model = SentencePieceProcessor(model_proto=self.model)
        ids = range(model.get_piece_size())
        self.bytes = {int(model.id_to_piece(i)[3:5], 16): i for i in ids if model.is_byte(i)}
        plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        self.pieces = {i: model.id_to_piece(i) for i in plain}
        self.ranks = {piece: -model.get_score(i) for i, piece in self.pieces.items()}
        self.decoded = {i: bytes([b]) for b, i in self.bytes.items()} | {i: p.replace(BLANK, " ").encode() for i, p in self.pieces.items()}
        self.automaton = ahocorasick.Automaton()
        for i, piece in self.pieces.items():
            self.automaton.add_word(piece, (i, len(piece)))
        self.automaton.make_automaton()
        # No merge crosses a character that is in no piece, nor, as long as no piece has one, a blank after another character.
        joined = any(re.search(f"[^{BLANK}]{BLANK}", p) for p in self.ranks)
        covered = re.escape("".join(sorted(set("".join(self.ranks)) - {BLANK})))
        self.words = re.compile(f"[{covered}{BLANK}]+|[^{covered}{BLANK}]+" if joined else f"{BLANK}*[{covered}]+|{BLANK}+|[^{covered}{BLANK}]+")
        self.word_ids, self.may_follow = _Remembered(self._encode_word), _Remembered(self._may_follow)
        self._processor = model

    def merged(self, text: str) -> list[str]:
        """Pieces of a short text by its merges: the neighbours whose joint piece has the best score first, then the leftmost ones."""
        parts = list(text)
        ranks = [self.ranks.get(a + b, np.inf) for a, b in zip(parts, parts[1:])]
        while ranks and (best := min(ranks)) < np.inf:
            at = ranks.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            del ranks[at]
            for i in range(max(at - 1, 0), min(at + 1, len(ranks))):
                ranks[i] = self.ranks.get(parts[i] + parts[i + 1], np.inf)
        return parts

    def _may_follow(self, pair: tuple[int, int]) -> bool:
        """Whether the second piece stays whole and apart after the first (-1: after nothing that merges)."""
        parts = [self.pieces[i] for i in pair if i >= 0]
        return self.merged("".join(parts)) == parts

    def _encode_word(self, word: str) -> bytes:
        last, start = [-1] * (len(word) + 1), [0] * (len(word) + 1)  # the last piece before each place, and where it starts
        may_follow = self.may_follow
        for end, (piece, length) in self.automaton.iter(word):
            end += 1
            if last[end] < 0 and may_follow[last[end - length], piece]:
                last[end], start[end] = piece, end - length
        ids, at = array("i"), len(word)
        while at:
            if last[at] >= 0:
                ids.append(last[at])
                at = start[at]
            else:
                at -= 1
                ids.extend(self.bytes[b] for b in reversed(word[at].encode()))
        ids.reverse()
        return ids.tobytes()

    def encode(self, text: str | None) -> np.ndarray:
        """Piece ids; none for a null or empty text."""
        if self._processor is None:
            self._load()
        words = self.words.findall(self._processor.normalize(text)) if text else []
        return np.frombuffer(b"".join(map(self.word_ids.__getitem__, words)), dtype=np.int32)

    def decode(self, ids: np.ndarray) -> str:
        if self._processor is None:
            self._load()
        return b"".join(map(self.decoded.__getitem__, ids.tolist())).decode(errors="replace")[1:]


def encode_documents(docs: DataFrame, model: str) -> DataFrame:
    """doc_id, n_pieces, ids and round_trip (whether decoding the ids gives the text again) of every whole text. Map-only."""
    codec = docs.sparkSession.sparkContext.broadcast(PieceCodec(tokenizer_bytes(model)))

    @F.pandas_udf("ids array<int>, round_trip boolean")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            ids = [codec.value.encode(t) for t in texts]
            same = [codec.value.decode(i) == (t or "") for i, t in zip(ids, texts)]
            yield pd.DataFrame({"ids": ids, "round_trip": same})

    return docs.select("doc_id", encoded("text").alias("_e")).select("doc_id", F.size("_e.ids").cast("long").alias("n_pieces"), "_e.ids", "_e.round_trip")


def decode_documents(encoded: DataFrame, model: str) -> DataFrame:
    """doc_id and text of a table with doc_id and ids; null or empty ids give an empty text."""
    codec = encoded.sparkSession.sparkContext.broadcast(PieceCodec(tokenizer_bytes(model)))

    @F.pandas_udf("string")
    def decoded(ids: pd.Series) -> pd.Series:
        return pd.Series([codec.value.decode(i) if i is not None else "" for i in ids], dtype=object)

    return encoded.select("doc_id", decoded("ids").alias("text"))
