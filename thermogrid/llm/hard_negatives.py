"""Hard negatives for contrastive training: vectors of another label that score nearly as high as a positive example.

Vectors are kept in tiles that hold one column for each dimension. An anchor reads the columns in falling order of its own components'
size, so most of a score is known early. What the unread dimensions can still add lies between two bounds, which each tile's smallest and
largest values give; a vector leaves the candidates as soon as no score within its bounds could be returned. What is left after the last
column has exact scores. Scores are inner products of whole numbers, which must stay below 2**53.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermogrid.llm.storage import stored

# Vectors in one tile, anchors that a task looks up in it, and columns read between two looks at the bounds.
TILE, ANCHORS, COLUMNS = 16_384, 4096, 8


@dataclass
class Tile:
    ids: np.ndarray
    labels: np.ndarray
    columns: np.ndarray  # one row for each dimension

    def __post_init__(self):
        self.least, self.most = self.columns.min(axis=1, initial=0), self.columns.max(axis=1, initial=0)

    def best(self, anchor: np.ndarray, candidates: np.ndarray, windows: list[tuple[float, float]], k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window (smallest and largest score), the places and scores of the k best candidates in it, ties to smaller ids."""
        anchor = np.pad(anchor, (0, max(0, len(self.columns) - len(anchor))))[:len(self.columns)]
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = np.sort((anchor * self.least, anchor * self.most), axis=0)[:, order]
        rest = np.hstack((ends[:, ::-1].cumsum(axis=1)[:, ::-1], np.zeros((2, 1))))  # bounds of what is unread before each column
        known = np.zeros(len(candidates))
        for start in range(0, len(order), COLUMNS):
            if not len(candidates):
                break
            read = order[start:start + COLUMNS]
            known = known + anchor[read] @ self.columns[np.ix_(read, candidates)]
            low, high = known + rest[:, min(start + COLUMNS, len(order))][:, None]
            wanted = np.zeros(len(candidates), dtype=bool)
            for smallest, largest in windows:
                possible = (high >= smallest) & (low <= largest)
                sure = low[(low >= smallest) & (high <= largest)]
                if len(sure) > k:
                    possible &= high >= np.partition(sure, len(sure) - k)[len(sure) - k]
                wanted |= possible
            candidates, known = candidates[wanted], known[wanted]
        found = []
        for smallest, largest in windows:
            inside = np.flatnonzero((known >= smallest) & (known <= largest))
            inside = inside[np.lexsort((self.ids[candidates[inside]], -known[inside]))[:k]]
            found.append((candidates[inside], known[inside]))
        return found


def _matrix(vectors: pd.Series) -> np.ndarray:
    size = max(map(len, vectors), default=0)
    return np.array([np.pad(np.asarray(v, dtype=float), (0, size - len(v))) for v in vectors]).reshape(len(vectors), size)


def tiles(vectors: DataFrame) -> DataFrame:
    """The stored tiles of `vectors` (vec_id, label, vector): each row has the ids, labels and columns of one."""
    share = F.pmod(F.xxhash64("vec_id"), F.lit(max(1, -(-vectors.count() // TILE))))

    def turned(rows: pd.DataFrame) -> pd.DataFrame:
        columns = [c.tobytes() for c in np.ascontiguousarray(_matrix(rows["vector"]).T)]
        return pd.DataFrame({"tile": rows["tile"][:1], "ids": [rows["vec_id"].to_numpy("int64").tobytes()], "labels": [rows["label"].to_numpy("int64").tobytes()], "columns": [columns]})

    packed = vectors.select(share.alias("tile"), "vec_id", "label", "vector").groupBy("tile").applyInPandas(turned, "tile long, ids binary, labels binary, columns array<binary>")
    return stored(packed, "vector-tiles")


def _read(row: pd.Series) -> Tile:
    ids, labels = (np.frombuffer(row[c], dtype=np.int64) for c in ("ids", "labels"))
    return Tile(ids, labels, np.array([np.frombuffer(c) for c in row["columns"]]).reshape(-1, len(ids)))


def _scanned(held: DataFrame, anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
    """anchor_id, window, vec_id, score: the k best vectors of each tile for each anchor and each of its `windows`."""
    blocks = max(1, -(-anchors.count() // ANCHORS))
    last_tile = held.agg(F.max("tile")).first()[0] or 0
    every = lambda last: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(last).cast("long")))
    asked = anchors.select("vec_id", "label", "vector", "windows", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"), every(last_tile).alias("tile"))
    copies = held.withColumn("block", every(blocks - 1))

    def scan(tile: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        rows = []
        if len(tile):
            tile = _read(tile.iloc[0])
            for anchor in wanted.itertuples():
                candidates = np.flatnonzero(((tile.labels == anchor.label) == same_label) & (tile.ids != anchor.vec_id))
                windows = [(w["low"], w["high"]) for w in anchor.windows]
                for i, (at, scores) in enumerate(tile.best(np.asarray(anchor.vector, dtype=float), candidates, windows, k)):
                    rows.append(pd.DataFrame({"anchor_id": anchor.vec_id, "window": i, "vec_id": tile.ids[at], "score": scores.astype("int64")}))
        return pd.concat(rows) if rows else pd.DataFrame({c: pd.Series(dtype="int64") for c in ("anchor_id", "window", "vec_id", "score")})

    found = copies.groupBy("tile", "block").cogroup(asked.groupBy("tile", "block")).applyInPandas(scan, "anchor_id long, window int, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90) -> DataFrame:
    """anchor_id, positive_id, rank (from 1), negative_id, positive_score, negative_score.

    Both tables have vec_id, label (whole numbers) and vector (an array of whole numbers; shorter ones count as filled up with zeros). An anchor's
    positives are the best scoring vectors of its own label, without itself. Its negatives, for each positive, are the best scoring ones of
    other labels whose score is `low` to `high` percent of the positive's. Ties go to smaller ids; where fewer exist, fewer are returned, and a
    positive without any gives no row. Rows with a null take no part. Repeated anchors count once, repeated vectors as often as they occur.
    """
    known = lambda df: df.select("vec_id", "label", "vector").dropna()
    held, anchors = tiles(known(vectors)), known(anchors).dropDuplicates(["vec_id"])
    everything = F.array(F.struct(F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high")))
    best = _scanned(held, anchors.withColumn("windows", everything), positives, same_label=True)
    pairs = stored(best.select(F.col("anchor_id").alias("vec_id"), (F.col("rank") - 1).alias("window"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positive-pairs")
    score = F.col("positive_score").cast("decimal(20,0)")  # exact, where doubles could round to a whole number
    bounds = F.struct("window", F.ceil(score * low / 100).cast("double").alias("low"), F.floor(score * high / 100).cast("double").alias("high"))
    windows = pairs.groupBy("vec_id").agg(F.array_sort(F.collect_list(bounds)).alias("windows"))
    near = _scanned(held, anchors.join(windows, "vec_id"), negatives, same_label=False)
    return near.withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score", "anchor_id": "vec_id"}).join(pairs, ["vec_id", "window"]).select(
        F.col("vec_id").alias("anchor_id"), "positive_id", "rank", "negative_id", "positive_score", "negative_score")
