"""Exact top-k search by inner product with M-trees.

Vectors of one length are nearest where their inner product is largest. One more coordinate brings every stored vector to the same length, so
the search for the largest products is one for the smallest distances. The vectors are dealt to trees of bounded size. A tree's pages hold
routing vectors with covering radii, and each entry keeps its distance to the vector that routes to its page. The search takes the page with
the smallest possible distance first, and the triangle inequality over the stored distances saves most distance computations.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Vectors in one tree, entries in one page, and queries that a task answers from one tree.
TREE, PAGE, QUERIES = 8192, 64, 2048
# Distances are rounded; a page or vector is left out only if it is farther than this beyond the current k-th.
SLACK = 1e-6


@dataclass
class Level:
    """Entries of all pages of one level: entry i routes to the entries `first[i]` to `last[i]` of the level below."""

    centre: np.ndarray
    radius: np.ndarray
    to_parent: np.ndarray
    first: np.ndarray
    last: np.ndarray


class MetricTree:
    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        """`vectors` has whole numbers; products of them must stay below 2**53."""
        length = (vectors ** 2).sum(axis=1)
        self.reach = length.max(initial=0.0)
        points = np.column_stack((vectors, np.sqrt(self.reach - length)))
        order = self._near_together(points)
        self.ids, self.vectors, self.points = ids[order], vectors[order], points[order]
        self.levels = [Level(np.arange(len(ids)), np.zeros(len(ids)), np.zeros(len(ids)), np.arange(len(ids)), np.arange(1, len(ids) + 1))]
        while len(self.levels[-1].centre) > 1:
            self._add_level()

    @staticmethod
    def _near_together(points: np.ndarray) -> np.ndarray:
        """An order in which near points follow each other: halves by nearness to one of two far points, again and again."""
        done, parts = [], [np.arange(len(points))]
        while parts:
            part = parts.pop()
            if len(part) <= PAGE:
                done.append(part)
                continue
            one = part[np.argmax(((points[part] - points[part[0]]) ** 2).sum(axis=1))]
            two = part[np.argmax(((points[part] - points[one]) ** 2).sum(axis=1))]
            side = points[part] @ (points[two] - points[one])
            half = PAGE * (-(-len(part) // PAGE) // 2)
            part = part[np.argpartition(side, half)]
            parts += [part[half:], part[:half]]
        return np.concatenate(done) if done else np.empty(0, dtype=np.int64)

    def _add_level(self) -> None:
        below = self.levels[-1]
        first = np.arange(0, len(below.centre), PAGE)
        last = np.minimum(first + PAGE, len(below.centre))
        centre = np.empty(len(first), dtype=np.int64)
        radius = np.empty(len(first))
        for i, (a, b) in enumerate(zip(first, last)):
            members = self.points[below.centre[a:b]]
            centre[i] = below.centre[a + np.argmin(((members - members.mean(axis=0)) ** 2).sum(axis=1))]
            below.to_parent[a:b] = np.sqrt(((members - self.points[centre[i]]) ** 2).sum(axis=1))
            radius[i] = (below.to_parent[a:b] + below.radius[a:b]).max()
        self.levels.append(Level(centre, radius, np.zeros(len(first)), first, last))

    def search(self, query: np.ndarray, k: int, without: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Ids and products of the k largest inner products, ties to smaller ids; `without` is left out."""
        found, scores, worst = np.empty(0, dtype=np.int64), np.empty(0), np.inf
        if not len(self.ids):
            return found, scores
        length = query @ query

        def distances(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            products = self.vectors[rows] @ query
            return products, np.sqrt(np.maximum(length + self.reach - 2 * products, 0))

        top = len(self.levels) - 1
        _, (start,) = distances(self.levels[top].centre)
        pages = [(0.0, top, 0, start)]
        while pages:
            nearest, height, entry, to_centre = heapq.heappop(pages)
            if nearest > worst + SLACK:
                break
            if height == 0:  # a tree of one vector
                rows = np.array([0])
            else:
                level, below = self.levels[height], self.levels[height - 1]
                rows = np.arange(level.first[entry], level.last[entry])
                rows = rows[np.abs(to_centre - below.to_parent[rows]) - below.radius[rows] <= worst + SLACK]
            products, away = distances(self.levels[max(0, height - 1)].centre[rows])
            if height > 1:
                least = np.maximum(away - below.radius[rows], 0)
                for i in np.flatnonzero(least <= worst + SLACK):
                    heapq.heappush(pages, (least[i], height - 1, rows[i], away[i]))
                continue
            other = self.ids[rows] != without
            found, scores = np.concatenate((found, self.ids[rows][other])), np.concatenate((scores, products[other]))
            best = np.lexsort((found, -scores))[:k]
            found, scores = found[best], scores[best]
            if len(found) == k:
                worst = np.sqrt(max(length + self.reach - 2 * scores[-1], 0))
        return found, scores


def largest_products(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """query_id, rank (from 1), vec_id, score: the k vectors with the largest inner product with each query, but not itself.

    Both tables have vec_id and vector, an array of whole numbers; shorter vectors count as filled up with zeros. Fewer than k other vectors give
    fewer rows. Every query meets every tree, in blocks of queries, and each meeting yields k rows at most.
    """
    trees, blocks = (max(1, -(-df.count() // size)) for df, size in ((vectors, TREE), (queries, QUERIES)))
    share = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    stored = vectors.select("vec_id", "vector", share(trees).alias("tree"), every(blocks).alias("block"))
    asked = queries.select("vec_id", "vector", share(blocks).alias("block"), every(trees).alias("tree"))

    def answer(held: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        size = max([len(v) for v in held["vector"]] + [len(v) for v in wanted["vector"]], default=0)
        matrix = lambda rows: np.array([np.pad(v, (0, size - len(v))) for v in rows], dtype=float).reshape(len(rows), size)
        tree = MetricTree(held["vec_id"].to_numpy(), matrix(held["vector"]))
        parts = [(q, *tree.search(v, k, without=q)) for q, v in zip(wanted["vec_id"], matrix(wanted["vector"]))]
        return pd.DataFrame({"query_id": np.repeat([q for q, _, _ in parts], [len(i) for _, i, _ in parts]).astype("int64"),
                             "vec_id": np.concatenate([i for _, i, _ in parts] or [[]]).astype("int64"),
                             "score": np.concatenate([s for _, _, s in parts] or [[]]).astype("int64")})

    found = stored.groupBy("tree", "block").cogroup(asked.groupBy("tree", "block")).applyInPandas(answer, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def whole_number_vectors(embeddings: DataFrame, *kept: str, factor: int = 256) -> DataFrame:
    """vec_id, the columns `kept` and vector: each component times `factor`, rounded down. Vectors that are null or hold a null or non-finite component
    are left out."""
    usable = F.col("embedding").isNotNull() & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return embeddings.where(usable).select("vec_id", *kept, F.transform("embedding", lambda x: F.floor(x.cast("double") * factor)).alias("vector"))
