"""Heatwave definitions compared with SQL statements over the same stored area daily table.

The area table is built once by the mapping chain and stored; the Spark definitions and the SQL then read the
same rows, so the comparison covers the definitions alone (windows, thresholds, gap filling, episodes).
"""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck
from thermogrid.operators import heat as H
from thermogrid.plans import heatwaves as HW
from thermogrid.plans.mapping import area_daily_query
from thermogrid.plans.sql import statement
from thermogrid.sources.tables import Layers


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def stored(request, spark, tmp_path_factory):
    """(data folder, folder holding area_daily and heatwaves as Parquet, the Spark wide table)."""
    data_dir = request.getfixturevalue(request.param)
    out = tmp_path_factory.mktemp("heatwaves")
    area_daily_query(spark, data_dir).write.parquet(str(out / "area_daily"))
    area = spark.read.parquet(str(out / "area_daily"))
    series = H.with_year(area.where(F.col("pmsi23_code").isNotNull() & F.col("date").isNotNull()))
    t = Layers(spark, data_dir)
    HW.heatwave_all(series, t.sacs_thresholds, t.mf_thresholds).write.parquet(str(out / "heatwaves"))
    return data_dir, out, spark.read.parquet(str(out / "heatwaves"))


def _sql(data_dir: str, out: Path, name: str):
    con = duck(data_dir)
    for table in ("area_daily", "heatwaves"):
        con.sql(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{out / table}/*.parquet')")
    return con.sql(statement(name))


def _check(df, rel):
    assert df.columns == rel.columns
    assert_same_rows(df, rel.fetchall())


def test_wide_table_matches_sql(stored):
    data_dir, out, wide = stored
    assert wide.count() > 0
    _check(wide, _sql(data_dir, out, "area_heatwaves").select(*wide.columns))


STEPS = {
    "rolling_mean_right": HW.rolling_mean_right_query,
    "sacs_day": HW.sacs_day_query,
    "heatwave_sacs": HW.heatwave_sacs_query,
    "heat_index": HW.heat_index_query,
    "mf_flags": HW.mf_flags_query,
    "mf_episode_days": HW.mf_episode_days_query,
    "heatwave_mf": HW.heatwave_mf_query,
    "pctl_flags": HW.pctl_flags_query,
    "pctl_min_duration": HW.pctl_min_duration_query,
    "heatwave_percentile": HW.heatwave_percentile_query,
}


@pytest.mark.parametrize("step", sorted(STEPS))
def test_each_definition_step_matches_sql(spark, stored, step):
    """Each registered step rebuilds the area table from the raw tables; the SQL reads the stored copy."""
    data_dir, out, _ = stored
    got = STEPS[step](spark, data_dir)
    _check(got, _sql(data_dir, out, "area_heatwaves").select(*got.columns))


def test_yearly_counts_match_sql(stored):
    data_dir, out, wide = stored
    _check(H.heatwave_days_by_year(wide, HW.YEARLY_FLAGS), _sql(data_dir, out, "heatwave_yearly_counts"))


def test_exposure_lags_match_sql(stored):
    data_dir, out, wide = stored
    _check(HW.lag_dilate_table(wide), _sql(data_dir, out, "heatwave_exposure_lags"))


def test_episode_list_matches_sql(stored):
    data_dir, out, wide = stored
    episodes = H.episodes_of(H.with_year(wide), "hw_mff", HW.KEYS).select(
        "pmsi23_code", "year", "start_date", "end_date", "n_days", "peak_temp_mean")
    _check(episodes, _sql(data_dir, out, "heatwave_episode_list"))


def test_department_percentiles_match_sql(spark, stored):
    data_dir, out, _ = stored
    got = HW.dept_percentiles_query(spark, data_dir)
    _check(got, _sql(data_dir, out, "area_heatwaves").select(*got.columns).distinct())


REPORTS = {
    "heatwave_yearly_counts": HW.heatwave_days_by_year_query,
    "heatwave_exposure_lags": HW.lag_dilate_query,
    "heatwave_episode_list": HW.heatwave_episodes_query,
}


@pytest.mark.parametrize("statement_name", sorted(REPORTS))
def test_registered_reports_match_sql(spark, stored, statement_name):
    """The report queries rebuild everything from the raw tables; the SQL reads the stored wide table."""
    data_dir, out, _ = stored
    _check(REPORTS[statement_name](spark, data_dir), _sql(data_dir, out, statement_name))
