"""Quantiles, runs and reports against plain computations."""

from __future__ import annotations

import datetime as dt
import random
from itertools import combinations, groupby

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows
from thermogrid.operators.episodes import run_lengths
from thermogrid.operators.quantiles import exact_quantiles
from thermogrid.plans import reports as R


def test_quantiles_equal_percentile(spark):
    rng = random.Random(2)
    rows = [(g, rng.choice([None, 1.5, rng.gauss(0, 9), float(rng.randrange(4))]), "x") for g in ("a", "a", "a", None, "b") for _ in range(700)]
    rows += [("one", 7.0, "x"), ("none", None, "x"), ("two", 1.0, "x"), ("two", 2.0, "x")] + [("hot", float(i // 3), "x") for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, v double, name string")
    levels = {"low": 0.0, "p3": 0.3, "p95": 0.95, "p99_5": 0.995, "top": 1.0}
    want = df.groupBy("g").agg(*[F.percentile("v", F.lit(p)).alias(n) for n, p in levels.items()]).collect()
    assert_same_rows(exact_quantiles(df, ["g"], "v", levels, ranges=8), want, digits=12)


def test_runs_of_any_value(spark):
    rng = random.Random(4)
    series = {k: [rng.choice([None, 0, 0, 1]) for _ in range(40)] for k in "ab"}
    day = lambda i: dt.date(2020, 5, 1) + dt.timedelta(days=i * (1 + i % 2))  # with missing days
    days = sorted({day(i) for i in range(60)})[:40]
    df = spark.createDataFrame([(k, d, v) for k, vs in series.items() for d, v in zip(days, vs)], "k string, date date, v int")
    want = []
    for k, vs in series.items():
        for value, run in groupby(zip(vs, days), key=lambda x: x[0]):
            run = [d for _, d in run]
            want.append((k, value, run[0], run[-1], len(run)))
    assert_same_rows(run_lengths(df, "v", ["k"]), want)


def wide_table(spark):
    rng = random.Random(6)
    flags = ", ".join(f"{c} int" for c in R.DEFINITIONS)
    rows = [(code, dt.date(year, 7, d), *[rng.choice([0, 0, 1, None]) for _ in R.DEFINITIONS]) for code in ("01001", "01002", "02001") for year in (2019, 2020) for d in range(1, 20)]
    return rows, spark.createDataFrame(rows, f"pmsi23_code string, date date, {flags}")


def test_exposure_and_agreement(spark):
    rows, table = wide_table(spark)
    codes = spark.createDataFrame([("A", "01001"), ("B", "01001"), ("C", "01002"), ("C", "01002"), ("D", "02001")], "com23_code string, pmsi23_code string")
    people = spark.createDataFrame([("A", 10), ("B", 5), ("C", 3)], "com string, ptot long")  # D is unknown
    size = {"01001": 15, "01002": 3, "02001": 0}
    want = []
    for dpt, year in {(r[0][:2], r[1].year) for r in rows}:
        for i, name in enumerate(R.DEFINITIONS):
            hot = [r[0] for r in rows if r[0][:2] == dpt and r[1].year == year and r[i + 2] == 1]
            population = sum(n for c, n in size.items() if c[:2] == dpt)
            days = sum(size[c] for c in hot)
            want.append((dpt, year, name, len(hot), days, population, days / population if population else None))
    assert_same_rows(R.heat_exposure(table, codes, people), want)
    want = []
    for (i, a), (j, b) in combinations(enumerate(R.DEFINITIONS), 2):
        cells = [(r[i + 2] == 1, r[j + 2] == 1) for r in rows]
        n = [cells.count(x) for x in ((True, True), (True, False), (False, True), (False, False))]
        want.append((a, b, *n, n[0] / sum(n[:3]) if sum(n[:3]) else None))
    assert_same_rows(R.definition_agreement(table), want)
    assert R.definition_agreement(table.where("false")).where("n_neither = 0 and overlap is null").count() == 45


def test_methods_match_on_null_keys(spark):
    schema = "pmsi23_code string, date date, temp_mean double"
    d, e = dt.date(2020, 5, 1), dt.date(2020, 5, 2)
    a = spark.createDataFrame([("x", d, 1.0), ("x", e, 2.0), (None, d, 5.0), (None, None, None)], schema)
    b = spark.createDataFrame([("x", d, 4.0), ("y", d, 1.0), (None, d, 5.0 + 1e-9), (None, None, 3.0)], schema)
    assert_same_rows(R.compare_methods(a, b), [("x", 1, 1, 0, 1, 1.0, 4.0, 3.0, 3.0), ("y", 0, 0, 1, 0, None, None, None, None), (None, 2, 0, 0, 1, 5.0, 5.0, 0.0, 0.0)])


def test_controls_share_area_month_and_weekday(spark):
    days = [dt.date(2020, 7, d) for d in range(1, 32)]
    hot = {8, 9}
    flags = [c for c in R.HW.LAG_DILATED]
    rows = [("a", d, float(d.day), int(d.day in hot), *[0] * len(flags)) for d in days]
    table = spark.createDataFrame(rows, "pmsi23_code string, date date, temp_mean double, hw_mff int, " + ", ".join(f"{c} int" for c in flags))
    want = [("a", d, c, float(d.day), float(c.day)) for d in days if {d.day, d.day - 1} & hot
            for c in days[1:] if not {c.day, c.day - 1} & hot and c.weekday() == d.weekday()]
    assert len(want) > 8
    assert_same_rows(R.matched_control_days(table), want)
