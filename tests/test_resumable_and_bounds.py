"""Resumable year-by-year build, the approximate percentile error bound, and centroids by brute force."""

from __future__ import annotations

import datetime as dt

from pathlib import Path

import numpy as np
from pyspark.sql import functions as F

from conftest import assert_same_rows
from thermogrid.operators import heat as H
from thermogrid.plans import layers as L
from thermogrid.plans.mapping import area_daily_query, area_series_query
from thermogrid.plans.resumable import AREA_COLUMNS, build_area_daily_by_year, read_area_daily_build
from thermogrid.sources.tables import read_table


def test_stopped_build_resumes_to_the_full_table(spark, odd_dir, scratch):
    out = f"{scratch}/area_by_year"
    first = build_area_daily_by_year(spark, odd_dir, out, stop_after=2)
    assert len(first) == 2
    shown = read_area_daily_build(spark, out)
    assert {r.y for r in shown.select(F.year("date").alias("y")).distinct().collect()} == {int(u) for u in first}
    # rows of a later year left behind by a run stopped in the middle of its write (made up for the test)
    years = sorted(r.year for r in spark.read.parquet(f"{out}/_work/clean_weather").select("year").distinct()
                   .collect())
    unfinished = next(y for y in years if str(y) not in first)
    junk = spark.createDataFrame([("ZZ999", dt.date(unfinished, 6, 1), 1.0, 1.0, 1.0, 1.0, 1.0, unfinished)],
                                 "pmsi23_code string, date date, temp_mean double, temp_max double, "
                                 "temp_min double, wind double, hum double, year int")
    junk.write.mode("append").partitionBy("year").parquet(str(next(Path(out).glob("inputs-*"))))
    assert read_area_daily_build(spark, out).where(F.col("pmsi23_code") == "ZZ999").count() == 0
    rest = build_area_daily_by_year(spark, odd_dir, out)
    assert not set(rest) & set(first)
    expected = area_daily_query(spark, odd_dir).select(*AREA_COLUMNS).collect()
    assert_same_rows(read_area_daily_build(spark, out), expected)
    assert build_area_daily_by_year(spark, odd_dir, out) == []
    assert_same_rows(read_area_daily_build(spark, out), expected)


def test_approximate_percentiles_within_bound(spark, small_dir):
    series = area_series_query(spark, small_dir)
    approx = {r.dpt: r for r in H.dept_percentiles(series, approx=True).collect()}
    values: dict[str, list[float]] = {}
    for r in series.select(F.substring("pmsi23_code", 1, 2).alias("dpt"), "temp_mean").collect():
        values.setdefault(r.dpt, [])
        if r.temp_mean is not None:
            values[r.dpt].append(r.temp_mean)
    assert set(approx) == set(values)
    for dpt, vals in values.items():
        vals.sort()
        n = len(vals)
        for col, p in (("p90", 0.9), ("p95", 0.95), ("p97_5", 0.975), ("p99_5", 0.995)):
            got = approx[dpt][col]
            if n == 0:
                assert got is None
                continue
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks, f"{dpt} {col}: {got} is not a value of the department"
            assert any(abs(k - p * n) <= 0.01 * n + 1 for k in ranks), (dpt, col, got)


def test_centroids_match_plain_shoelace(spark, odd_dir):
    rows = read_table(spark, odd_dir, "municipalities").dropDuplicates(["insee_com", "geom"]).collect()
    # a code carried by several different outlines stands for their union: moments of all its rows add up
    moments: dict[str, list[float]] = {}
    for r in rows:
        a_sum = mx = my = 0.0
        for polygon in r.geom:
            for k, ring in enumerate(polygon):
                xy = np.array([(p.x, p.y) for p in ring], dtype=float)
                x0, y0, x1, y1 = xy[:-1, 0], xy[:-1, 1], xy[1:, 0], xy[1:, 1]
                cross = x0 * y1 - x1 * y0
                a = cross.sum() / 2.0
                cx = ((x0 + x1) * cross).sum() / 6.0
                cy = ((y0 + y1) * cross).sum() / 6.0
                sign = 1.0 if (a >= 0) == (k == 0) else -1.0  # outer ring adds, holes subtract
                a_sum += sign * a
                mx += sign * cx
                my += sign * cy
        acc = moments.setdefault(r.insee_com, [0.0, 0.0, 0.0])
        acc[0] += a_sum
        acc[1] += mx
        acc[2] += my
    expected = [(code, mx / a, my / a) for code, (a, mx, my) in moments.items()]
    got = L.polygon_centroid_query(spark, odd_dir)
    assert_same_rows(got, expected, digits=4)
