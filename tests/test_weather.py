"""Weather cleaning, its quality reports, the text readers and the streaming cleaner."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest

from conftest import assert_matches_sql, assert_same_rows
from thermogrid.plans import weather as W
from thermogrid.plans.sql import statement
from thermogrid.sources.tables import RAW_WEATHER_SCHEMA, Layers


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_clean_weather_matches_sql(spark, request, which):
    d = request.getfixturevalue(which)
    assert_matches_sql(W.clean_weather_query(spark, d), d, statement("clean_weather"))


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_quarantine_matches_sql(spark, request, which):
    d = request.getfixturevalue(which)
    assert_matches_sql(W.quarantine_weather_query(spark, d), d, statement("weather_quarantine"))


def test_reconcile_matches_sql(spark, odd_dir):
    assert_matches_sql(W.reconcile_grid_coords_query(spark, odd_dir), odd_dir, statement("grid_coords_reconciled"))


def _raw(spark, rows):
    return spark.createDataFrame(rows, RAW_WEATHER_SCHEMA)


def test_parsing_rules_on_odd_values(spark, small_dir):
    # made-up raw rows exercising every parsing rule
    gp = Layers(spark, small_dir).grid_points.orderBy("num_maille").first()
    x, y = str(int(gp.lambx)), str(int(gp.lamby))
    vals = ["1.5", " 2.5 ", "3,5", "NA", "", None, "-0.5", "+7", "1e3"]
    rows = [(f" {x}", y, "20150601", v, v, v, v, "0", v, "0", "0", "0") for v in vals]
    rows += [
        (x, y, "2015061", "1", "1", "1", "1", "0", "1", "0", "0", "0"),    # seven digits
        (x, y, "20150231", "1", "1", "1", "1", "0", "1", "0", "0", "0"),   # not a real date
        (x, y, "20150101", "1", "1", "1", "1", "0", "1", "0", "0", "0"),   # winter
        ("1", "1", "20150601", "1", "1", "1", "1", "0", "1", "0", "0", "0"),  # unknown point
        (x, y, None, "1", "1", "1", "1", "0", "1", "0", "0", "0"),
    ]
    raw = _raw(spark, rows)
    clean = W.clean_weather(raw, Layers(spark, small_dir).grid_points)
    got = sorted((r.t_q is None, r.t_q) for r in clean.collect())
    assert got == sorted((v is None, v) for v in [1.5, 2.5, None, -0.5, 7.0])
    reasons = sorted(r.reason for r in W.quarantine_weather(raw, Layers(spark, small_dir).grid_points).collect())
    assert reasons == ["bad_date", "bad_date", "bad_date", "unknown_point"]


def test_summary_stats_brute_force(spark, odd_dir):
    clean = W.clean_weather_query(spark, odd_dir)
    stats = {r.variable: r for r in W.weather_summary_stats(clean).collect()}
    pdf = clean.toPandas()
    for var in W.VALUE_COLUMNS:
        v = pdf[var].dropna().to_numpy(dtype=float)
        r = stats[var]
        assert r.n_rows == len(pdf) and r.n_null == int(pdf[var].isna().sum())
        q1, med, q3 = np.quantile(v, [0.25, 0.5, 0.75])
        assert r.q1 == pytest.approx(q1) and r.median == pytest.approx(med) and r.q3 == pytest.approx(q3)
        assert r.mean == pytest.approx(v.mean()) and r.min == v.min() and r.max == v.max()
