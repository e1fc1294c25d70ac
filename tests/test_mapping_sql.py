"""Mapping aggregates compared with SQL statements over the same stored geometric inputs.

Cell weights, centroid assignments and population pieces come from the geometry operators (tested on their own
against brute force); they are stored, and the Spark aggregates and the SQL then read the same rows.
"""

from __future__ import annotations

import re

import pytest

from conftest import assert_same_rows, duck
from thermogrid.operators import areal as A
from thermogrid.operators import diagnostics as D
from thermogrid.plans import boundaries
from thermogrid.plans import mapping as M
from thermogrid.plans.sql import composed, statement
from thermogrid.plans.weather import clean_weather
from thermogrid.sources.tables import Layers


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def stored(request, spark, tmp_path_factory):
    data_dir = request.getfixturevalue(request.param)
    out = tmp_path_factory.mktemp("mapping")
    t = Layers(spark, data_dir)
    M.overlay_weights_query(spark, data_dir).write.parquet(str(out / "overlay_weights"))
    M.centroid_daily_query(spark, data_dir).write.parquet(str(out / "centroid_daily"))
    M.population_pieces_query(spark, data_dir).write.parquet(str(out / "population_pieces"))
    A.pop_centroid_pick(spark.read.parquet(str(out / "population_pieces"))).write.parquet(
        str(out / "pop_centroid_pick"))
    return data_dir, out, t


def _sql(data_dir, out, text):
    con = duck(data_dir)
    for table in ("overlay_weights", "centroid_daily", "population_pieces", "pop_centroid_pick"):
        con.sql(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{out / table}/*.parquet')")
    return con.sql(text)


def _check(df, rel):
    assert df.columns == rel.columns
    assert_same_rows(df, rel.fetchall())


def test_overlay_daily_means(spark, stored):
    data_dir, out, t = stored
    daily = A.weighted_overlay_daily(clean_weather(t.weather_grid_raw, t.grid_points),
                                     spark.read.parquet(str(out / "overlay_weights")))
    _check(daily, _sql(data_dir, out, composed("overlay_daily_means", "clean_weather")))


def test_area_population_means(spark, stored):
    data_dir, out, t = stored
    area = A.area_daily(spark.read.parquet(str(out / "centroid_daily")), t.commune_codes, t.commune_population)
    _check(area, _sql(data_dir, out, statement("area_population_means")))


def test_population_piece_choice(spark, stored):
    data_dir, out, t = stored
    picked = A.pop_centroid_pick(spark.read.parquet(str(out / "population_pieces")))
    _check(picked, _sql(data_dir, out, statement("population_piece_choice")))


def test_coverage_gap_codes(spark, stored):
    data_dir, out, t = stored
    gaps = D.coverage_gaps(t.municipalities, t.commune_codes, t.commune_population,
                           spark.read.parquet(str(out / "pop_centroid_pick")))
    _check(gaps, _sql(data_dir, out, statement("coverage_gap_codes")))


def test_weights_sum_to_one_per_municipality(spark, stored):
    data_dir, out, t = stored
    con = _sql(data_dir, out, "SELECT insee_com, sum(weight_fraction) AS s FROM overlay_weights GROUP BY 1")
    assert all(abs(s - 1.0) < 1e-9 for _, s in con.fetchall())


def test_review_candidates(spark, stored):
    data_dir, out, t = stored
    pieces = spark.read.parquet(str(out / "population_pieces"))
    picked = spark.read.parquet(str(out / "pop_centroid_pick"))
    _check(D.missing_area_candidates(pieces, picked), _sql(data_dir, out, statement("review_candidates")))


def test_repeated_keys(spark, stored):
    data_dir, out, t = stored
    picked = spark.read.parquet(str(out / "pop_centroid_pick"))
    report = D.duplicate_keys([("municipalities", t.municipalities, "insee_com"),
                               ("commune_codes", t.commune_codes, "com23_code"),
                               ("pop_centroid_pick", picked, "insee_com")])
    _check(report, _sql(data_dir, out, statement("repeated_keys")))


def test_area_roll_up_of_overlay_values(spark, stored, tmp_path):
    """The area-weighted municipal values roll up by the same rule as the centroid values."""
    data_dir, out, t = stored
    daily = A.weighted_overlay_daily(clean_weather(t.weather_grid_raw, t.grid_points),
                                     spark.read.parquet(str(out / "overlay_weights")))
    daily.write.parquet(str(tmp_path / "overlay_daily"))
    stored_daily = spark.read.parquet(str(tmp_path / "overlay_daily"))
    area = A.area_daily(stored_daily, t.commune_codes, t.commune_population, {c: c for c in A.DAILY_VALUES})
    con = duck(data_dir)
    con.sql(f"CREATE VIEW centroid_daily AS SELECT insee_com, date, temp_mean AS t_q, temp_max AS tsup_h_q, "
            f"temp_min AS tinf_h_q, wind AS ff_q, hum AS hu_q FROM read_parquet('{tmp_path / 'overlay_daily'}/*.parquet')")
    _check(area, con.sql(statement("area_population_means")))


def test_municipal_regions(spark, stored, tmp_path):
    data_dir, out, t = stored
    daily = A.weighted_overlay_daily(clean_weather(t.weather_grid_raw, t.grid_points),
                                     spark.read.parquet(str(out / "overlay_weights")))
    daily.write.parquet(str(tmp_path / "overlay_daily"))
    stored_daily = spark.read.parquet(str(tmp_path / "overlay_daily"))
    con = duck(data_dir)
    con.sql(f"CREATE VIEW overlay_daily AS SELECT * FROM read_parquet('{tmp_path / 'overlay_daily'}/*.parquet')")
    _check(A.attach_region(stored_daily, t.grid_cells), con.sql(statement("municipal_regions")))


@pytest.mark.parametrize("query", [M.weighted_overlay_daily_query, M.attach_region_query, M.area_daily_overlay_query, boundaries.boundary_update_impact_query])
def test_weather_is_dealt_by_municipal_day_before_it_is_summed(spark, small_dir, query):
    plan = query(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    above_weights = re.split(r"Join \[num_maille", plan)[0]
    assert above_weights != plan
    assert re.findall(r"HashAggregate|Exchange hashpartitioning\(\w+", above_weights)[-1] == "Exchange hashpartitioning(insee_com"


@pytest.mark.parametrize("query", [M.attach_region_query, boundaries.boundary_update_impact_query])
def test_more_weather_is_dealt_to_more_tasks(spark, small_dir, query, monkeypatch):
    monkeypatch.setattr(A, "WEATHER_ROWS_PER_TASK", 20)
    tasks = spark.read.parquet(f"{small_dir}/weather_grid_raw.parquet").count() // 20
    plan = query(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"Exchange hashpartitioning\(insee_com#\d+, date#\d+, (\d+)\)", plan)[1] == str(tasks)
