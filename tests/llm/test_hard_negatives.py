"""Hard negatives against all products."""

from __future__ import annotations

import numpy as np
import pytest

from thermogrid.llm import hard_negatives


@pytest.mark.parametrize("tile, anchors", [(60, 7), (16_384, 4096)])
def test_negatives_equal_all_products(spark, monkeypatch, tile, anchors):
    monkeypatch.setattr(hard_negatives, "TILE", tile)
    monkeypatch.setattr(hard_negatives, "ANCHORS", anchors)
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(4, 20))
    labels = rng.integers(0, 4, 300)
    vectors = np.floor(20 * (centres[labels] + centres[(labels + 1) % 4] + rng.normal(size=(300, 20)) / 2)).astype(int)
    vectors[200:215], labels[200:215] = vectors[3], 1  # ties
    rows = [(i, int(label), v.tolist(), "x") for i, (label, v) in enumerate(zip(labels, vectors))] + [(900, None, [1], "x"), (901, 1, None, "x"), (902, 9, [5], "x")]
    table = spark.createDataFrame(rows, "vec_id long, label int, vector array<long>, window string")  # the last is named like a working column
    got = sorted(map(tuple, hard_negatives.hard_negatives(table, table.where("vec_id % 10 = 0 or vec_id > 900"), positives=3, negatives=6).collect()))
    labels, vectors, want = np.append(labels, 9), np.vstack((vectors, [[5] + [0] * 19])), []
    ids = np.append(np.arange(300), 902)
    for a in np.flatnonzero((ids % 10 == 0) | (ids > 900)):
        scores = vectors @ vectors[a]
        order = np.lexsort((ids, -scores))
        for p in [i for i in order if labels[i] == labels[a] and i != a][:3]:
            near = [i for i in order if labels[i] != labels[a] and 30 * scores[p] <= 100 * scores[i] <= 90 * scores[p]][:6]
            want += [(ids[a], ids[p], r + 1, ids[i], scores[p], scores[i]) for r, i in enumerate(near)]
    assert len(want) > 200 and got == sorted(want)
    assert hard_negatives.hard_negatives(table, table.where("false")).count() == 0 == hard_negatives.hard_negatives(table.where("false"), table).count()
