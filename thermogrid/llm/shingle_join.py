"""Exact self-join of documents on the Jaccard similarity of their word n-grams, as connected groups.

Shingles are hashed, and the range of hashes (the universe) is cut into segments, so many per size band that two linked
sets must agree in whole segments: with at most H different shingles between them, H + 1 segments leave one untouched. The
hash of a set's part in each segment is indexed; sets that share one are candidates. Costs decide the details: short sets, whose
segments would hold too few shingles to be telling, index few large segments with all their one-deletion neighbours instead; longer
ones have some segments to spare and leave out their own smallest ones, which many unrelated sets would share.

Sets with equal shingles are one node from the start. Many unrelated sets share a signature too, and gathered by that alone, most of a
large corpus would be one cluster. So all pairs that share one are first compared by their sketches: a bit tells whether an even or an odd
number of a set's shingles fall on its place, so that two sketches never differ in more bits than their sets in shingles. Only pairs
that may still link are gathered into clusters, and within a cluster the similarity of every pair is computed exactly from the texts.
Large groups and clusters are compared block by block in separate tasks.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermogrid.llm.storage import stored
from thermogrid.operators.components import components

SHINGLE = 3
# Least similarity, in percent.
PERCENT = 90
# A segment of fewer shingles than this is too common to index if there is another way.
TELLING = 6
# From so many differences on, leaving out small segments costs less than indexing every one-deletion neighbour.
FEW = 4
# Bits of the filter that keeps texts without a candidate from being moved, whatever their number: 2 MB for every task.
FILTER_BITS = 1 << 24
# Sets compared with each other in one task: by their shingles, and by their sketches, which take about a fiftieth of the space.
BLOCK, SKETCHED_BLOCK = 256, 4096
# Sketches that a task gets at once, from as many groups as it takes.
SKETCHES_AT_ONCE = 50_000
# Bits of the smallest sketch.
SKETCH_BITS = 512

_M1, _M2, _M3 = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _M2
    return x ^ (x >> np.uint64(29))


def shingles(text: str | None, size: int = SHINGLE) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of `size` words; of all words, if there are fewer. A-Z count as a-z."""
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, dtype=np.uint64)
    if len(words) < size:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words), seed=len(words))], dtype=np.uint64)
    hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    runs = hashed[:len(words) - size + 1]
    for i in range(1, size):
        runs = _mixed(runs * _M1) + hashed[i:len(words) - size + 1 + i]
    runs = np.sort(_mixed(runs * _M3))
    return runs[np.concatenate(([True], runs[1:] != runs[:-1]))]


@lru_cache(maxsize=4096)
def band(size: int, percent: int) -> tuple[int, int, int]:
    """Number, smallest and largest size of the band that `size` lies in. Linked sets are in one band or in neighbouring ones."""
    number, low = 0, 1
    while True:
        high = 100 * low // percent  # the largest size that a set of size `low` can link with
        if size <= high:
            return number, low, high
        number, low = number + 1, high + 1


@lru_cache(maxsize=4096)
def segmentation(low: int, high: int, percent: int) -> tuple[int, int, bool]:
    """Segments of a band, how many each set may leave out, and whether one-deletion neighbours are indexed.

    `high` bounds the smaller set of a pair. Then the larger has at most high * 100 / percent shingles, and the two differ in at most
    high * (100 - percent) / percent places.
    """
    differences = high * (100 - percent) // percent
    small = differences and low / (differences + 1) < TELLING
    if small and differences < FEW:
        return differences // 2 + 1, 0, True  # two differences for each segment, and one segment with at most one
    if small:
        spare = max(1, differences // 5)
    else:
        spare = 0 if differences < 16 else 1 + differences // 50
    return differences + 1 + 2 * spare, spare, False  # both sets of a pair leave out `spare`


def signatures(hashes: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """What a set is indexed by: as the smaller set of a pair in its own band, as the larger also in the band below."""
    if not len(hashes):
        return np.empty(0, dtype=np.int64)
    number, low, high = band(len(hashes), percent)
    bands = [(number, low, high)]
    if low > 1 and len(hashes) * percent <= 100 * (low - 1):
        bands.append(band(low - 1, percent))
    values = _mixed(hashes * _M3)
    total = np.concatenate((np.zeros(1, dtype=np.uint64), np.cumsum(values, dtype=np.uint64)))
    found = []
    for number, low, high in bands:
        segments, spare, deletions = segmentation(low, high, percent)
        edges = np.arange(1, segments, dtype=np.uint64) * np.uint64(((1 << 64) - 1) // segments)
        cuts = np.concatenate(([0], np.searchsorted(hashes, edges), [len(hashes)]))
        sizes, sums = np.diff(cuts), total[cuts[1:]] - total[cuts[:-1]]
        place = np.arange(segments, dtype=np.uint64) + np.uint64((number + 1) << 32)
        if deletions:
            segment = np.repeat(np.arange(segments), sizes)
            sums, place = np.concatenate((sums, sums[segment] - values)), np.concatenate((place, place[segment]))
        elif spare:
            kept = np.argsort(sizes, kind="stable")[spare:]
            sums, place = sums[kept], place[kept]
        found.append(_mixed(sums + _mixed(place * _M1)))
    return np.unique(np.concatenate(found)).view(np.int64)


def sketch(hashes: np.ndarray) -> np.ndarray:
    """Parity of the number of shingles on each of at least as many bits as there are shingles, as 64-bit words; their number is a power of 2."""
    bits = max(SKETCH_BITS, 1 << (len(hashes) - 1).bit_length()) if len(hashes) else SKETCH_BITS
    odd = np.bincount((hashes & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(bool)).view(np.uint64)


def _folded(words: np.ndarray, length: int) -> np.ndarray:
    """The sketch that the same set has with fewer bits."""
    while len(words) > length:
        words = words[:len(words) // 2] ^ words[len(words) // 2:]
    return words


def _node(hashes: np.ndarray) -> int | None:
    """A number for the set, equal for equal sets; None for the empty one."""
    return xxhash.xxh3_64_intdigest(hashes.tobytes()) - (1 << 63) if len(hashes) else None


def indexed(docs: DataFrame, size: int = SHINGLE) -> DataFrame:
    """doc_id, n_shingles, node (equal for equal sets, null for empty ones) and sketch of every whole text."""

    @F.pandas_udf("n_shingles long, node long, sketch binary")
    def index(texts: pd.Series) -> pd.DataFrame:
        sets = [shingles(t, size) for t in texts]
        return pd.DataFrame({"n_shingles": [len(s) for s in sets], "node": pd.array([_node(s) for s in sets], dtype="Int64"),
                             "sketch": [sketch(s).tobytes() for s in sets]})

    return docs.select("doc_id", index("text").alias("_s")).select("doc_id", "_s.*")


def _sharing(docs: DataFrame, percent: int, size: int) -> DataFrame:
    """members: the sorted nodes that share a signature, once for each such group of two or more."""

    @F.pandas_udf("node long, signatures array<long>")
    def sign(texts: pd.Series) -> pd.DataFrame:
        sets = [shingles(t, size) for t in texts]
        return pd.DataFrame({"node": pd.array([_node(s) for s in sets], dtype="Int64"), "signatures": [signatures(s, percent) for s in sets]})

    entries = docs.select(sign("text").alias("_s")).select("_s.node", F.explode("_s.signatures").alias("signature"))
    first = F.first("node").over(Window.partitionBy("signature").orderBy("node").rowsBetween(Window.unboundedPreceding, 0))
    others = entries.select("signature", "node", first.alias("first")).where("node != first").groupBy("signature", "first").agg(F.collect_set("node").alias("others"))
    return others.select(F.array_sort(F.concat(F.array("first"), "others")).alias("members")).distinct()


def _near_groups(rows: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Within each unit of `rows`, the sets that a chain of possible links joins to another, as edges (node, root)."""
    rows = rows.sort_values("unit", ignore_index=True)
    nodes, sizes, unit = (rows[c].to_numpy() for c in ("node", "n_shingles", "unit"))
    words = [np.frombuffer(s, dtype=np.uint64) for s in rows["sketch"]]
    cuts = np.flatnonzero(np.concatenate(([True], unit[1:] != unit[:-1], [True])))
    found = []
    for start, end in zip(cuts[:-1], cuts[1:], strict=True):
        length = min(len(w) for w in words[start:end])
        bits, n = np.stack([_folded(w, length) for w in words[start:end]]), sizes[start:end]
        rest = np.arange(end - start)
        while len(rest) > 1:
            root, rest = rest[0], rest[1:]
            front = [root]
            while front and len(rest):
                at = front.pop()
                different = np.bitwise_count(bits[rest] ^ bits[at]).sum(axis=1, dtype=np.int64)
                near = (100 + percent) * different <= (100 - percent) * (n[rest] + n[at])
                near &= 100 * np.minimum(n[rest], n[at]) >= percent * np.maximum(n[rest], n[at])
                front.extend(rest[near])
                found.extend((nodes[start + i], nodes[start + root]) for i in rest[near])
                rest = rest[~near]
    return pd.DataFrame(found, columns=["node", "root"], dtype=np.int64).drop_duplicates()


def _candidates(sharing: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Edges (node, root) that connect all pairs of a group whose sketches allow a link."""
    groups = stored(sharing, "signature-groups")
    blocks = F.ceil(F.size("members") / SKETCHED_BLOCK)
    placed = groups.select(F.xxhash64("members").alias("group"), blocks.alias("blocks"), F.posexplode("members").alias("place", "node"))
    block = F.pmod("place", "blocks")
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda other: (other != block) | (F.col("blocks") == 1))
    paired = placed.select("group", "node", block.alias("block"), F.explode(others).alias("other"))
    units = paired.select("node", F.xxhash64("group", F.least("block", "other"), F.greatest("block", "other")).alias("unit"))
    tasks = 1 + (groups.agg(F.sum(F.size("members") * blocks)).first()[0] or 0) // SKETCHES_AT_ONCE
    sketched = units.join(sets.select("node", "n_shingles", "sketch"), "node").groupBy(F.pmod("unit", F.lit(tasks)))
    return sketched.applyInPandas(lambda rows: _near_groups(rows, percent), "node long, root long")


def _links(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Square matrix of the pairs that link, from the exact sizes of all intersections."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[column] > 1
    owner, (_, column) = owner[shared], np.unique(column[shared], return_inverse=True)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), dtype=np.float64)
    columns = int(column[-1]) + 1 if len(column) else 0
    width = max(1, min(columns, 4_000_000 // len(sets)))
    for start in range(0, columns, width):
        low, high = np.searchsorted(column, [start, start + width])
        part = np.zeros((len(sets), width), dtype=np.float32)
        part[owner[low:high], column[low:high] - start] = 1
        common += part @ part.T
    return 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)


def _linked_groups(rows: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Each set's smallest linked partner chain within one block pair, as edges (node, root)."""
    rows = rows.drop_duplicates("node").sort_values("node", ignore_index=True)
    links = _links([np.frombuffer(s, dtype=np.uint64) for s in rows["shingles"]], percent)
    root = np.full(len(rows), -1)
    for first in range(len(rows)):
        if root[first] < 0:
            root[first], front = first, np.array([first])
            while len(front):
                front = np.flatnonzero(links[front].any(axis=0) & (root < 0))
                root[front] = first
    nodes = rows["node"].to_numpy()
    return pd.DataFrame({"node": nodes, "root": nodes[root]})[root != np.arange(len(rows))]


def _possible(texts: DataFrame, members: DataFrame) -> DataFrame:
    """The rows of `texts` whose doc_id may be in `members`: all that are, and few others while members are fewer than the bits."""
    place = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))
    bit = F.expr(f"shiftleft(1L, cast(pmod(xxhash64(doc_id), {FILTER_BITS}) % 64 as int))")
    words = members.groupBy(F.floor(place / 64).alias("_word")).agg(F.bit_or(bit).alias("_bits"))
    return texts.withColumn("_word", F.floor(place / 64)).join(F.broadcast(words), "_word").where(F.col("_bits").bitwiseAND(bit) != 0).select(*texts.columns)


def near_duplicate_groups(docs: DataFrame, percent: int = PERCENT, size: int = SHINGLE) -> DataFrame:
    """doc_id, n_shingles, component_id: the smallest doc_id that a document reaches over links, itself included.

    Two documents link when their shingle sets have a Jaccard similarity of at least `percent`. No pair is lost: there is no cap on
    candidates. A null or blank text has an empty set and links with nothing. Rows with one doc_id are one document to the links.
    """
    index = stored(indexed(docs, size), "shingle-index")
    sets = index.where("node is not null").groupBy("node").agg(F.min_by(F.struct("n_shingles", "sketch"), "doc_id").alias("_s"), F.min("doc_id").alias("doc_id"))
    sets = sets.select("node", "doc_id", "_s.*")
    clusters = components(_candidates(_sharing(docs, percent, size), sets, percent))

    sizes = clusters.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    members = clusters.join(sizes, "component").withColumn("block", F.pmod(F.xxhash64("node"), "blocks")).join(sets.select("node", "doc_id"), "node")

    @F.pandas_udf("found long, shingles binary")
    def hashed(texts: pd.Series) -> pd.DataFrame:
        found = [shingles(t, size) for t in texts]
        return pd.DataFrame({"found": pd.array([_node(s) for s in found], dtype="Int64"), "shingles": [s.tobytes() for s in found]})

    hashed = hashed.asNondeterministic()  # else the filter on `found` hashes every text once more, with a second Python worker for each task
    texts = _possible(docs.select("doc_id", "text"), members).join(members, "doc_id")
    placed = texts.select("node", "component", "block", "blocks", hashed("text").alias("_s")).where("node = _s.found")
    paired = placed.select("node", "component", "block", "_s.shingles", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other"))
    groups = paired.groupBy("component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    links = groups.applyInPandas(lambda rows: _linked_groups(rows, percent), "node long, root long")

    first = F.first("node").over(Window.partitionBy("doc_id").orderBy("node").rowsBetween(Window.unboundedPreceding, 0))
    same_id = index.where("node is not null and doc_id is not null").select("node", first.alias("root")).where("node != root")
    grouped = index.join(components(links.union(same_id)), "node", "left").select("doc_id", "n_shingles", F.coalesce("component", "node").alias("group"))
    least = grouped.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("least"))
    return grouped.join(least, "group", "left").select("doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id"))


def _with_row_keys(docs: DataFrame) -> DataFrame:
    """`docs` with `_row`, a number that no other row has: doc_id if it is one, else a number stored with the texts."""
    if docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").isEmpty():
        return docs.withColumn("_row", F.col("doc_id"))
    return stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-texts")


def keep_first_of_groups(docs: DataFrame, percent: int = PERCENT, size: int = SHINGLE) -> DataFrame:
    """`docs` with one row of each group only, the one with the smallest doc_id, all columns unchanged.

    Rows are compared by their texts alone, so different texts stay when they have one doc_id or none. Documents without words are
    in no group and all stay, except for repeats of a doc_id.
    """
    rows = _with_row_keys(docs)
    groups = near_duplicate_groups(rows.select(F.col("_row").alias("doc_id"), "text"), percent, size)
    groups = groups.select(F.col("doc_id").alias("_row"), F.when(F.col("n_shingles") > 0, F.col("component_id")).alias("group"))
    members = stored(groups.join(rows.select("_row", "doc_id"), "_row"), "near-duplicates")
    wordless = F.col("group").isNull()
    alone = F.when(wordless, F.col("doc_id")), F.when(wordless & F.col("doc_id").isNull(), F.col("_row"))
    first = members.groupBy("group", alone[0].alias("id"), alone[1].alias("row")).agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")).alias("first"))
    copies = members.select("_row").join(first.select("first._row"), "_row", "left_anti")
    return rows.join(copies, "_row", "left_anti").select(*docs.columns)
