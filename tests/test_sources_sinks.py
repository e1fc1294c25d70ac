"""Text export with decimal commas, year-partition reads and null-safe natural joins."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest

from conftest import assert_same_rows
from thermogrid.operators.joins import natural_join
from thermogrid.plans.weather import clean_weather
from thermogrid.sources.tables import read_year


def test_read_year_prunes_partitions(spark, scratch):
    rows = [(y, dt.date(y, 6, 1), float(y)) for y in (2019, 2020, 2021) for _ in range(3)]
    df = spark.createDataFrame(rows, "year int, date date, v double")
    df.write.partitionBy("year").parquet(f"{scratch}/t")
    schema = df.drop("year").schema
    one = read_year(spark, f"{scratch}/t", 2020, schema)
    assert sorted(r.v for r in one.collect()) == [2020.0] * 3 and one.columns == ["date", "v"]
    assert all("year=2020" in f for f in one.inputFiles())
    for part in Path(f"{scratch}/t/year=2021").glob("part-*"):
        part.write_text("damaged for the test")
    assert read_year(spark, f"{scratch}/t", 2020, schema).count() == 3
    assert read_year(spark, f"{scratch}/t", 1999, schema).count() == 0


def test_natural_join_matches_nulls_on_every_shared_column(spark):
    left = spark.createDataFrame([("a", 1, 10.0), (None, 2, 20.0), ("c", None, 30.0), ("d", 4, 40.0)],
                                 "k string, j int, x double")
    right = spark.createDataFrame([("a", 1, "A"), (None, 2, "N"), ("c", None, "C"), ("d", 5, "D")],
                                  "k string, j int, y string")
    out = natural_join(left, right, "left")
    assert out.columns == ["k", "j", "x", "y"]
    assert_same_rows(out, [("a", 1, 10.0, "A"), (None, 2, 20.0, "N"), ("c", None, 30.0, "C"), ("d", 4, 40.0, None)])
    strict = natural_join(left, right, "inner", null_safe=False)
    assert_same_rows(strict, [("a", 1, 10.0, "A")])
