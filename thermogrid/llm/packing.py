"""Pack tokenized documents into training sequences of a fixed length, by minimum bin slack.

Each sequence starts from the longest piece left and is completed by the fullest combination of the lengths still
available, found by subset sums over a bit set. Pieces of one length are interchangeable, so the packing is decided on
the count of pieces per length (at most `capacity` numbers, whatever the corpus size): a combination is repeated as often
as the counts allow. The pieces themselves are only numbered within their length and looked up in that plan.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermogrid.llm.storage import stored, tokenizer_bytes

SEQUENCE_LENGTH = 2048
# Closes every document.
END_ID = 0
# Distinct strings whose ids a worker remembers; later ones are encoded each time they occur.
REMEMBERED = 500_000
# Pieces of one length numbered by one task.
ROWS_PER_NUMBERING = 200_000
# The symbols that stand for bytes in a byte-level vocabulary: printable bytes are themselves, the others follow from 256.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_SYMBOLS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}
_PLAIN_LETTERS = frozenset("abcdefghijklmnopqrstuvwxyzàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿß")


class _Ids(dict):
    """Little-endian ids by blank-free string. Letters followed by one punctuation mark are two words to the tokenizer
    and case does not matter, so such strings are put together from their parts."""

    def __init__(self, tokenizer):
        super().__init__()
        self.tokenizer = tokenizer

    def __missing__(self, word: str) -> bytes:
        lower = word.lower()
        if lower[-1:] in (",", ".", ";", ":", "!", "?") and _PLAIN_LETTERS.issuperset(lower[:-1]) and len(lower) > 1:
            ids = self[lower[:-1]] + self[lower[-1]]
        elif lower != word and _PLAIN_LETTERS.issuperset(lower):
            ids = self[lower]
        else:
            if word and _PLAIN_LETTERS.issuperset(word):  # needs no normalizing or splitting, only the merges
                symbols = word.encode().decode("latin-1").translate(_SYMBOLS)
                found = [t.id for t in self.tokenizer.model.tokenize(symbols)]
            else:
                found = self.tokenizer.encode(word, add_special_tokens=False).ids
            ids = np.array(found, dtype="<u4").tobytes()
        if len(self) < REMEMBERED:
            self[word] = ids
        return ids


class WordEncoder:
    """Encodes texts with a tokenizer that drops white space and never joins text across it."""

    def __init__(self, description: bytes):
        self.description = description
        self._ids = None

    def __getstate__(self):
        return {"description": self.description, "_ids": None}

    def encode(self, text: str | None) -> bytes:
        """Ids as little-endian unsigned 32-bit integers."""
        if self._ids is None:
            from tokenizers import Tokenizer

            self._ids = _Ids(Tokenizer.from_str(self.description.decode()))
        return b"".join(map(self._ids.__getitem__, (text or "").replace("\n", " ").split(" ")))


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """doc_id, piece (from 0), start, length, ids (binary, little-endian unsigned 32-bit): each document's tokens and
    the closing id 0, cut only where a document is longer than `capacity`. A null or empty text is the closing id alone;
    repeated rows give repeated pieces. Map-only."""
    encoder = docs.sparkSession.sparkContext.broadcast(WordEncoder(tokenizer_bytes(tokenizer)))
    end = np.array([END_ID], dtype="<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = encoder.value.encode(text) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, part))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(
        cut, f"doc_id {kind}, piece int, start long, length long, ids binary")


def fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """The multiset of available lengths with the largest sum up to `room`, longer lengths first."""
    lengths = sorted((n for n, c in counts.items() if c and n <= room), reverse=True)
    within = (1 << (room + 1)) - 1
    reach, steps = 1, []
    for length in lengths:
        left, size = min(counts[length], room // length), 1
        while left:  # powers of two copies give every number of copies
            take = min(size, left)
            steps.append((length, take, reach))
            reach |= (reach << (length * take)) & within
            left, size = left - take, size * 2
        if reach >> room & 1:
            break
    total = reach.bit_length() - 1
    chosen: dict[int, int] = {}
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            total -= length * take
            chosen[length] = chosen.get(length, 0) + take
    return chosen


def packing_plan(counts: dict[int, int], capacity: int) -> pd.DataFrame:
    """Which sequences the pieces of each length go to.

    One row per length and combination: pieces numbered `first` to `last` of this length lie `copies` to a sequence,
    one after another from `offset`, in the sequences from `sequence` on. At most `capacity` combinations arise, as
    each uses up a length.
    """
    counts, rows, sequence = dict(counts), [], 0
    used = dict.fromkeys(counts, 0)
    while counts:
        longest = max(counts)
        counts[longest] -= 1
        combination = fullest(counts, capacity - longest)
        counts[longest] += 1
        combination[longest] = combination.get(longest, 0) + 1
        times = min(counts[n] // k for n, k in combination.items())
        offset = 0
        for length, copies in sorted(combination.items(), reverse=True):
            rows.append((length, used[length], used[length] + times * copies - 1, copies, offset, sequence))
            offset += length * copies
            used[length] += times * copies
            counts[length] -= times * copies
            if not counts[length]:
                del counts[length]
        sequence += times
    plan = pd.DataFrame(rows, columns=["length", "first", "last", "copies", "offset", "sequence"], dtype="int64")
    return plan.sort_values(["length", "first"], ignore_index=True)


def pack(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """`pieces` (any stored table with a `length` from 1 to `capacity`) with sequence_id and offset.

    No row is dropped or cut. The pieces of one length are numbered in several tasks where they are many: each task
    numbers one hash share, and shares follow each other. An empty table gives an empty result.
    """
    per_length = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    if per_length and not 1 <= min(per_length) <= max(per_length) <= capacity:
        raise ValueError(f"piece lengths must lie between 1 and {capacity}")
    plan = packing_plan(per_length, capacity)
    shares = max(1, -(-max(per_length.values(), default=1) // ROWS_PER_NUMBERING))
    shared = pieces.withColumn("_share", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shares)).cast("int"))
    before = Window.partitionBy("length").orderBy("_share").rowsBetween(Window.unboundedPreceding, -1)
    sizes = shared.groupBy("length", "_share").agg(F.count("*").alias("_n"))
    starts = sizes.select("length", "_share", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    number = F.row_number().over(Window.partitionBy("length", "_share").orderBy("doc_id", "piece")) - 1
    numbered = (shared.withColumn("_in_share", number).join(starts, ["length", "_share"])
                .withColumn("_number", F.col("_before") + F.col("_in_share")))
    columns = {c: plan[c].to_numpy() for c in plan}
    keys = columns["length"] * (1 << 44) + columns["first"]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, position: pd.Series) -> pd.DataFrame:
        length, position = length.to_numpy(), position.to_numpy()
        row = np.searchsorted(keys, length * (1 << 44) + position, side="right") - 1
        turn, slot = np.divmod(position - columns["first"][row], columns["copies"][row])
        return pd.DataFrame({"sequence_id": columns["sequence"][row] + turn,
                             "offset": columns["offset"][row] + slot * length})

    return (numbered.withColumn("_place", place("length", "_number"))
            .select(*pieces.columns, "_place.sequence_id", "_place.offset"))


def packed_documents(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Where each piece of each document lies, with a CRC-32 of its ids to verify the written sequences by."""
    pieces = token_pieces(docs, tokenizer, capacity).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack(stored(pieces, "token-pieces"), capacity)


def packed_sequences(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """The sequences themselves: sequence_id, n_tokens, doc_ids and ids (binary, little-endian unsigned 32-bit)."""
    placed = pack(stored(token_pieces(docs, tokenizer, capacity), "token-pieces"), capacity)
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    joined = F.aggregate("parts", F.lit(b""), lambda ids, part: F.concat(ids, part["ids"]))
    return (placed.groupBy("sequence_id").agg(F.sum("length").alias("n_tokens"), parts.alias("parts"))
            .select("sequence_id", "n_tokens", F.col("parts.doc_id").alias("doc_ids"), joined.alias("ids")))
