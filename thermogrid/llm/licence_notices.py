"""Find short licence notices in texts, also misspelt ones.

A notice with at most k edits, cut into k + 1 pieces, still holds one piece unchanged. Exact search for the pieces gives the few
places worth a look; there the fuzzy matching of the `regex` library verifies the edits and gives the span.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Wording and label of the notices, in lower case without punctuation.
NOTICES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
    "gnu general public license version 3": "gpl-3",
    "gnu general public license version 2": "gpl-2",
    "mozilla public license version 2": "mpl-2",
    "bsd 3 clause license": "bsd-3-clause",
    "creative commons attribution noncommercial": "cc-by-nc",
}
# One edit for so many characters; shorter notices are matched exactly, since one letter changes their meaning.
CHARACTERS_PER_EDIT = 10
# What tells one licence from another allows no edits: its name, its number, the "non" of noncommercial, and the last character.
DISTINCT = regex.compile(r"\bmit\b|\b[0-9]+\b|\bnon(?=commercial)|.$")
# Except that scanned texts confuse these letters; each counts as an edit.
LOOKALIKES = {"i": "[il1]"}

# Words are runs of ASCII letters and digits and of anything beyond ASCII; all other bytes separate them.
_TABLE = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
MATCH = "label string, wording string, first_word long, n_words long, edits int, found string"


@dataclass
class Notice:
    wording: str
    label: str
    edits: int = field(init=False)

    def __post_init__(self):
        text = self.wording.encode()
        self.edits = len(text) // CHARACTERS_PER_EDIT
        self.pattern = regex.compile(f"(?b)(?<= ){self._parts()}(?= )".encode())
        size = -(-len(text) // (self.edits + 1))
        self.pieces = [(at, text[at:at + size]) for at in range(0, len(text), size)]

    def _parts(self) -> str:
        """The wording as a pattern: its distinct parts in groups, and up to `edits` edits in each part between them."""
        pattern, done, self.distinct = "", 0, []
        for part in DISTINCT.finditer(self.wording):
            start, end = part.span()
            if start > done:
                pattern += f"(?:{regex.escape(self.wording[done:start])}){{e<={self.edits}}}"
            # A whole word stays one: beside it is a blank or, where that is missing, the next word.
            if self.wording[start - 1] == " ":
                pattern += f"(?<=[ {self.wording[start - 2]}])"
            pattern += "(" + "".join(LOOKALIKES.get(c, regex.escape(c)) for c in part[0]) + ")"
            if self.wording[end:end + 1] == " ":
                pattern += f"(?=[ {self.wording[end + 1]}])"
            self.distinct.append(part[0].encode())
            done = end
        return pattern

    def exact(self, text: bytes) -> list[int]:
        needle, found, at = b" " + self.wording.encode() + b" ", [], -1
        while (at := text.find(needle, at + 1)) >= 0:
            found.append(at + 1)
        return found

    def fuzzy(self, text: bytes) -> list[tuple[int, int, int]]:
        """(start, end, edits) of misspelt occurrences, found from an unchanged piece each."""
        found, length = {}, len(self.wording)
        for offset, piece in self.pieces if self.edits else ():
            at = -1
            while (at := text.find(piece, at + 1)) >= 0:
                low = max(0, at - offset - self.edits - 1)
                if m := self.pattern.search(text, low, at - offset + length + self.edits + 1):
                    edits = sum(m.fuzzy_counts) + sum(a != b for x, y in zip(self.distinct, m.groups()) for a, b in zip(x, y))
                    if 0 < edits <= self.edits:
                        found[m.start()] = (m.start(), m.end(), edits)
        return sorted(found.values())


def notices_in(text: str | None, notices: list[Notice]) -> tuple[int, list[tuple]]:
    """Number of words, and every notice as (label, wording, first word, words, edits, text found)."""
    words = (text or "").encode().translate(_TABLE).split()
    plain = b" " + b" ".join(words) + b" "
    matches = []
    for notice in notices:
        n = len(notice.wording.split())
        exact = notice.exact(plain)
        matches += [(notice.label, notice.wording, plain.count(b" ", 0, at) - 1, n, 0, notice.wording) for at in exact]
        for start, end, edits in notice.fuzzy(plain):
            if not any(start < at + len(notice.wording) and at < end for at in exact):
                matches.append((notice.label, notice.wording, plain.count(b" ", 0, start) - 1, plain.count(b" ", start, end) + 1, edits, plain[start:end].decode(errors="replace")))
    return len(words), matches


def find_notices(docs: DataFrame, notices: dict[str, str] = NOTICES) -> DataFrame:
    """doc_id, n_words, matches (array of structs) of every whole text; one row per input row, map-only.

    Words count from 0. A null or empty text has no words and no matches.
    """
    wanted = list(notices.items())

    @F.pandas_udf(f"n_words long, matches array<struct<{', '.join(x.replace(' ', ':') for x in MATCH.split(', '))}>>")
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        compiled = [Notice(*x) for x in wanted]
        names = [x.split()[0] for x in MATCH.split(", ")]
        for texts in batches:
            rows = [notices_in(t, compiled) for t in texts]
            yield pd.DataFrame({"n_words": [n for n, _ in rows], "matches": [[dict(zip(names, m)) for m in found] for _, found in rows]})

    return docs.select("doc_id", search("text").alias("_s")).select("doc_id", "_s.*")


def notice_report(docs: DataFrame, base: list[str]) -> DataFrame:
    """Labels per document. Exact places of the wordings in `base` are counted and located; labels from all matches are listed,
    and the score is 1 less the share of edited characters in the best match."""
    is_base = lambda m: m["wording"].isin(base) & (m["edits"] == 0)
    starts = F.transform("base", lambda m: m["first_word"])
    names = lambda c: F.array_join(F.array_sort(F.array_distinct(F.transform(c, lambda m: m["label"]))), ",")
    quality = F.array_max(F.transform("matches", lambda m: 1 - m["edits"] / F.length(m["wording"])))
    return find_notices(docs).withColumn("base", F.filter("matches", is_base)).select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        names("base").alias("base_labels"), names("matches").alias("labels"), F.coalesce(quality, F.lit(0.0)).alias("score"))
