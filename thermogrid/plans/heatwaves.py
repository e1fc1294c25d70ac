"""Heatwave jobs over area daily series, and the final wide deliverable.

Every definition runs on series partitioned by (pmsi23_code, year) and ordered by date; the whole chain shares
that one window specification, so the wide table costs one shuffle for the series plus the one aggregation by
department for the percentile thresholds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermogrid.operators import episodes as E
from thermogrid.operators import heat as H
from thermogrid.operators.events import events
from thermogrid.operators.joins import broadcast_if_small
from thermogrid.plans.mapping import area_series_query
from thermogrid.plans.weather import clean_weather
from thermogrid.session import store
from thermogrid.sources.tables import Layers

KEYS = ["pmsi23_code", "year"]
YEARLY_FLAGS = ["hw_sacs", "hw_mff", *H.pctl_fused_names()]


def _series(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.with_year(area_series_query(spark, data_dir))


def rolling_mean_right_query(spark: SparkSession, data_dir: str) -> DataFrame:
    w = E.series_window(KEYS)
    s = _series(spark, data_dir)
    return s.select(
        "pmsi23_code", "date",
        E.rolling_mean_right("temp_min", w).alias("temp_min02"),
        E.rolling_mean_right("temp_max", w).alias("temp_max02"),
    )


def _sacs(spark: SparkSession, data_dir: str) -> DataFrame:
    s = H.with_dept_thresholds(_series(spark, data_dir), "pmsi23_code", Layers(spark, data_dir).sacs_thresholds,
                               ["ibm_min", "ibm_max"])
    return H.sacs_series(s, KEYS)


def sacs_day_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return _sacs(spark, data_dir).select("pmsi23_code", "date", "dpt", "ibm_min", "ibm_max", "sacs_day")


def heatwave_sacs_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return _sacs(spark, data_dir).select("pmsi23_code", "date", "hw_sacs_raw", "hw_sacs")


def heat_index_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return area_series_query(spark, data_dir).select("pmsi23_code", "date", H.heat_index("temp_mean", "hum").alias("hi"))


def _mf_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    s = H.with_dept_thresholds(_series(spark, data_dir), "pmsi23_code", Layers(spark, data_dir).mf_thresholds,
                               ["p99_5_tmean", "p97_5_tmean", "p95_tmean"])
    return H.mf_flags(s)


def mf_flags_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return _mf_flags(spark, data_dir).select("pmsi23_code", "date", "spic", "sdeb", "sint")


def mf_episode_days_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.mf_episode_days(_mf_flags(spark, data_dir), KEYS).select("pmsi23_code", "date", "mf_day")


def heatwave_mf_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.mf_series(_mf_flags(spark, data_dir), KEYS).select("pmsi23_code", "date", "hw_mf", "hw_mff")


def dept_percentiles_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.dept_percentiles(area_series_query(spark, data_dir))


def dept_percentiles_approx_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.dept_percentiles(area_series_query(spark, data_dir), approx=True)


def _pctl(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _series(spark, data_dir)
    return H.pctl_series(s, KEYS, H.dept_percentiles(s))


def pctl_flags_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return _pctl(spark, data_dir).select("pmsi23_code", "date", *H.pctl_flag_names())


def pctl_min_duration_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return _pctl(spark, data_dir).select("pmsi23_code", "date", *H.pctl_duration_names())


def heatwave_percentile_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return _pctl(spark, data_dir).select("pmsi23_code", "date", *H.pctl_fused_names())


HEATWAVE_ALL_COLUMNS = [
    "pmsi23_code", "date", "temp_max", "temp_min", "temp_mean", "hum", "hw_sacs", "hw_mff", "hi",
    *H.pctl_duration_names(), *H.pctl_fused_names(),
]


def heatwave_all(series: DataFrame, sacs: DataFrame, meteofr: DataFrame) -> DataFrame:
    """Every definition on one series table (with `year`), as one wide row per area day."""
    t = H.with_dept_thresholds(series, "pmsi23_code", sacs, ["ibm_min", "ibm_max"]).drop("dpt")
    t = H.with_dept_thresholds(t, "pmsi23_code", meteofr, ["p99_5_tmean", "p97_5_tmean", "p95_tmean"])
    t = H.sacs_series(t, KEYS)
    t = H.mf_series(H.mf_flags(t), KEYS)
    t = t.withColumn("hi", H.heat_index("temp_mean", "hum"))
    t = H.pctl_series(t, KEYS, H.dept_percentiles(series))
    return t.select(*HEATWAVE_ALL_COLUMNS)


def heatwave_all_query(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Layers(spark, data_dir)
    return heatwave_all(_series(spark, data_dir), t.sacs_thresholds, t.mf_thresholds)


def heatwave_days_by_year_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.heatwave_days_by_year(heatwave_all_query(spark, data_dir), YEARLY_FLAGS)


LAG_DILATED = ["hw_sacs", *H.pctl_duration_names()]


def lag_dilate_table(table: DataFrame) -> DataFrame:
    """Flags extended one row forward (same day or the day after), per area series."""
    t = H.with_year(table)
    w = E.series_window(KEYS)
    return t.select(
        "pmsi23_code", "date",
        E.lag_dilate("hw_mff", w).alias("hw_mff_l01"),
        *[E.lag_dilate(c, w).alias(c) for c in LAG_DILATED],
    )


def lag_dilate_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return lag_dilate_table(heatwave_all_query(spark, data_dir))


def heatwave_episodes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    t = H.with_year(heatwave_all_query(spark, data_dir))
    return H.episodes_of(t, "hw_mff", KEYS).select(
        "pmsi23_code", "year", "start_date", "end_date", "n_days", "peak_temp_mean")


def heatwave_episodes_by_definition_query(spark: SparkSession, data_dir: str) -> DataFrame:
    t = H.with_year(heatwave_all_query(spark, data_dir))
    return H.episodes_by_definition(t, YEARLY_FLAGS, KEYS).select(
        "definition", "pmsi23_code", "year", "start_date", "end_date", "n_days", "peak_temp_mean")


def grid_heatwave_sacs(clean: DataFrame, grid_points: DataFrame, sacs: DataFrame) -> DataFrame:
    """Dual-threshold heatwave days per grid cell, from cell-day means of the clean rows."""
    daily = clean.groupBy("num_maille", "date", "year").agg(
        F.avg("tinf_h_q").alias("temp_min"), F.avg("tsup_h_q").alias("temp_max"))
    dep = grid_points.select("num_maille", F.col("num_dep").alias("_code"))
    keys = ["num_maille", "year"]
    s = daily.join(broadcast_if_small(dep), "num_maille", "left")
    s = H.with_dept_thresholds(s, "_code", sacs, ["ibm_min", "ibm_max"])
    return H.sacs_series(s, keys).select("num_maille", "date", "sacs_day", "hw_sacs_raw", "hw_sacs")


def grid_heatwave_sacs_query(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Layers(spark, data_dir)
    return grid_heatwave_sacs(clean_weather(t.weather_grid_raw, t.grid_points), t.grid_points, t.sacs_thresholds)


def heat_events_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heatwaves followed through space and time: hot days of neighbouring grid points as one event with its extent, length and peak."""
    t = Layers(spark, data_dir)
    clean = clean_weather(t.weather_grid_raw, t.grid_points)
    daily = store(clean.groupBy("num_maille", "date", "year").agg(*[F.avg(c).alias(c) for c in ("tinf_h_q", "tsup_h_q")]), "point-days")
    hot = grid_heatwave_sacs(daily, t.grid_points, t.sacs_thresholds).where("hw_sacs = 1")
    temps = daily.select("num_maille", "date", F.col("tsup_h_q").alias("temp"))
    return events(hot.select("num_maille", "date").join(temps, ["num_maille", "date"]), t.grid_points)
