"""Series operators of the heatwave definitions against row-by-row Python versions on random series."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from thermogrid.operators import episodes as E

KEYS = ["k", "year"]


def _series(spark, flags, cols):
    rows = []
    for k, seq in enumerate(flags):
        for i, vals in enumerate(seq):
            rows.append((k, 2020, i, *vals))
    schema = "k int, year int, date int, " + ", ".join(f"{c} int" for c in cols)
    return spark.createDataFrame(rows, schema)


def _collect(df, col):
    out = {}
    for r in df.orderBy("k", "date").collect():
        out.setdefault(r.k, []).append(r[col])
    return [out[k] for k in sorted(out)]


def fuse_py(seq, max_gap=3, blocker=None):
    h = [1 if v == 1 else 0 for v in seq]
    res = h[:]
    ones = [i for i, v in enumerate(h) if v == 1]
    for a, b in zip(ones, ones[1:]):
        if 0 < b - a - 1 < max_gap and (blocker is None or all(blocker[j] == 0 for j in range(a + 1, b))):
            for j in range(a + 1, b):
                res[j] = 1
    return res


def mf_days_py(spic, sdeb, sint, max_below=3):
    n = len(spic)
    s = [1 if v == 1 else 0 for v in sdeb]
    p = [1 if v == 1 else 0 for v in spic]
    it = [1 if v == 1 else 0 for v in sint]
    out = [0] * n
    i = 0
    while i < n:
        if p[i] == 1:
            start = i
            while start - 1 >= 0 and s[start - 1] == 1:
                start -= 1
            end = i
            j = i + 1
            while j < n:
                if s[j] == 1:
                    end = j
                    j += 1
                    continue
                k = j
                while k < n and s[k] == 0:
                    k += 1
                if k < n and k - j < max_below and not any(it[j:k]):
                    j = k
                    continue
                break
            for m in range(start, end + 1):
                if s[m] == 1:
                    out[m] = 1
            i = end + 1
        else:
            i += 1
    return out


def test_fuse_gaps_random(spark):
    rnd = random.Random(1)
    flags = [[(rnd.choice([0, 1, 1, None]), rnd.choice([0, 0, 0, 1, None])) for _ in range(rnd.randint(1, 30))]
             for _ in range(40)]
    df = _series(spark, flags, ["f", "b"])
    plain = _collect(E.fuse_gaps(df, "f", "out", KEYS), "out")
    blocked = _collect(E.fuse_gaps(df, "f", "out", KEYS, blocker="b"), "out")
    for seq, got, got_b in zip(flags, plain, blocked):
        assert got == fuse_py([v[0] for v in seq])
        assert got_b == fuse_py([v[0] for v in seq], blocker=[0 if v[1] == 0 else 1 for v in seq])


def test_mf_episode_days_random(spark):
    rnd = random.Random(2)
    flags = []
    for _ in range(60):
        seq = []
        for _ in range(rnd.randint(1, 40)):
            t = rnd.random()
            # ordered thresholds: a peak day is a start day, an interruption day is not
            spic, sdeb, sint = (1, 1, 0) if t < 0.1 else (0, 1, 0) if t < 0.5 else (0, 0, rnd.choice([0, 1, None]))
            seq.append((spic, sdeb, sint))
        flags.append(seq)
    df = _series(spark, flags, ["spic", "sdeb", "sint"])
    got = _collect(E.mf_episode_days(df, KEYS), "mf_day")
    for seq, g in zip(flags, got):
        assert g == mf_days_py([v[0] for v in seq], [v[1] for v in seq], [v[2] for v in seq])


def test_min_duration_and_rolling_mean(spark):
    rnd = random.Random(4)
    flags = [[(rnd.choice([0, 1, 1, None]),) for _ in range(rnd.randint(1, 12))] for _ in range(40)]
    df = _series(spark, flags, ["f"])
    w = E.series_window(KEYS)
    out = df.select("k", "date", E.min_duration("f", w, 2).alias("d2"), E.min_duration("f", w, 3).alias("d3"),
                    E.rolling_mean_right(F.col("f").cast("double"), w).alias("m"))

    def and3(*xs):
        if any(x == 0 for x in xs):
            return 0
        return None if any(x is None for x in xs) else 1

    def or3(*xs):
        if any(x == 1 for x in xs):
            return 1
        return None if any(x is None for x in xs) else 0

    for seq, d2, d3, m in zip(flags, _collect(out, "d2"), _collect(out, "d3"), _collect(out, "m")):
        f = [v[0] for v in seq]

        def g(i, f=f):
            return f[i] if 0 <= i < len(f) else None

        for i in range(len(f)):
            assert d2[i] == or3(and3(g(i), g(i - 1)), and3(g(i), g(i + 1)))
            assert d3[i] == or3(and3(g(i - 2), g(i - 1), g(i)), and3(g(i - 1), g(i), g(i + 1)),
                                and3(g(i), g(i + 1), g(i + 2)))
            window = [g(i - 2), g(i - 1), g(i)]
            exp = None if any(x is None for x in window) else sum(window) / 3
            assert m[i] == (pytest.approx(exp) if exp is not None else None)
