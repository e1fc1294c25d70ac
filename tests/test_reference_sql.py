"""Queries whose result SQL can state, compared with that SQL on the small and the odd tables."""

from __future__ import annotations

import pytest

from conftest import assert_matches_sql
from thermogrid.plans import heatwaves as HW
from thermogrid.plans import layers as L
from thermogrid.plans import reports as R
from thermogrid.plans import weather as W
from thermogrid.plans.sql import composed, statement
from thermogrid.sources.tables import read_table

CASES = {
    "summary": (W.weather_summary_stats_query, lambda: composed("weather_variable_summary", "clean_weather")),
    "lambert93": (L.to_lambert93_query, lambda: statement("lambert93_grid_points")),
    "points_in_cells": (L.spatial_join_points_query, lambda: composed("grid_points_in_cells", "territory_cells")),
    "grid_heatwaves": (HW.grid_heatwave_sacs_query, lambda: composed("grid_cell_heatwaves", "clean_weather")),
    "area_perimeter": (L.polygon_area_query, lambda: statement("municipal_area_perimeter")),
    "layer_box": (L.bbox_filter_query, lambda: statement("municipalities_in_box")),
    "filled_weather": (W.fill_missing_weather_query, lambda: composed("weather_filled_from_neighbours", "clean_weather")),
    "alert_thresholds": (R.alert_thresholds_query, lambda: statement("heat_alert_thresholds")),
    "department_means": (R.weighted_mean_strict_query, lambda: statement("department_daily_means")),
    "flag_runs": (R.run_lengths_query, lambda: statement("heat_flag_runs")),
    "centroids": (L.polygon_centroid_query, lambda: statement("municipal_centroids")),
}


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("case", sorted(CASES))
def test_query_matches_sql(spark, request, which, case):
    data_dir = request.getfixturevalue(which)
    query, sql = CASES[case]
    assert_matches_sql(query(spark, data_dir), data_dir, sql())


def test_lambert93_false_origin(spark):
    """The projection's own origin (3 E, 46.5 N) lands on its false origin (700000, 6600000)."""
    from pyspark.sql import functions as F

    from thermogrid.functions.geometry import to_lambert93

    p = spark.range(1).select(to_lambert93(F.lit(3.0), F.lit(46.5)).alias("p")).first().p
    assert p.x == pytest.approx(700000.0, abs=1e-6)
    assert p.y == pytest.approx(6600000.0, abs=1e-6)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_raw_layer_sql_reads_what_the_reader_reads(spark, request, which):
    """The export statement is the raw table with empty text as NULL, as the text reader returns it."""
    data_dir = request.getfixturevalue(which)
    raw = read_table(spark, data_dir, "weather_grid_raw")
    from pyspark.sql import functions as F

    assert_matches_sql(raw.select(*[F.nullif(F.col(c), F.lit("")).alias(c) for c in raw.columns]), data_dir,
                       statement("weather_csv_export"))
