"""Jobs mapping grid weather to municipalities and health areas, over a folder of input layers.

Each `*_query(spark, data_dir)` returns the deliverable as a lazy DataFrame; `plans.jobs` writes the ones a
production run keeps (weights reused by later daily runs, daily tables partitioned by year).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermogrid.operators import areal as A
from thermogrid.operators.spatial import filter_grid
from thermogrid.plans.weather import clean_weather
from thermogrid.session import materialize
from thermogrid.sources.tables import Layers


def filter_grid_query(spark: SparkSession, data_dir: str, include: Sequence[int] = ()) -> DataFrame:
    return filter_grid(Layers(spark, data_dir).grid_cells, list(include))


def filter_metropolitan_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.filter_metropolitan(Layers(spark, data_dir).municipalities)


def overlay_weights_query(spark: SparkSession, data_dir: str, include: Sequence[int] = (),
                          exclude: Sequence[int] = ()) -> DataFrame:
    t = Layers(spark, data_dir)
    return A.overlay_weights(t.grid_cells, t.municipalities, include, exclude)


def weighted_overlay_daily_query(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Layers(spark, data_dir)
    clean = clean_weather(t.weather_grid_raw, t.grid_points)
    return A.weighted_overlay_daily(clean, A.overlay_weights(t.grid_cells, t.municipalities), A.municipal_day_tasks(t.weather_grid_raw))


def attach_region_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.attach_region(weighted_overlay_daily_query(spark, data_dir), Layers(spark, data_dir).grid_cells)


def population_pieces_query(spark: SparkSession, data_dir: str, with_centroid: bool = False) -> DataFrame:
    t = Layers(spark, data_dir)
    return A.population_pieces(t.pop_squares, t.municipalities, with_centroid)


def pop_centroid_pick_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.pop_centroid_pick(population_pieces_query(spark, data_dir))


def municipality_centroids_query(spark: SparkSession, data_dir: str) -> DataFrame:
    picked = A.pop_centroid_pick(population_pieces_query(spark, data_dir, with_centroid=True))
    return A.municipality_centroids(picked, Layers(spark, data_dir).municipalities)


def assign_cell_query(spark: SparkSession, data_dir: str) -> DataFrame:
    cells = filter_grid(Layers(spark, data_dir).grid_cells)
    return A.assign_cell(municipality_centroids_query(spark, data_dir), cells)


def nearest_cell_fallback_query(spark: SparkSession, data_dir: str) -> DataFrame:
    cells = filter_grid(Layers(spark, data_dir).grid_cells)
    return A.nearest_cell_fallback(municipality_centroids_query(spark, data_dir), cells)


def overlay_pieces_query(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Layers(spark, data_dir)
    return A.overlay_pieces(t.grid_cells, t.municipalities)


def centroid_daily_query(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Layers(spark, data_dir)
    return A.centroid_daily(assign_cell_query(spark, data_dir), clean_weather(t.weather_grid_raw, t.grid_points))


def area_daily_query(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Layers(spark, data_dir)
    return A.area_daily(centroid_daily_query(spark, data_dir), t.commune_codes, t.commune_population)


def area_daily_overlay_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Health-area daily values rolled up from the area-weighted municipal values (first mapping method).

    The municipal values are dealt out by day, so that all municipalities of an area are summed in one place.
    """
    t = Layers(spark, data_dir)
    same = {c: c for c in A.DAILY_VALUES}
    return A.area_daily(weighted_overlay_daily_query(spark, data_dir).repartition("date"), t.commune_codes, t.commune_population, same)


def area_series_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area daily rows with a known code and date, the input of every heatwave definition.

    Stored once (below the shared checkpoint folder), so the definitions and the percentile thresholds built on
    it read the stored rows instead of re-running the mapping chain.
    """
    return materialize(
        area_daily_query(spark, data_dir).where(F.col("pmsi23_code").isNotNull() & F.col("date").isNotNull()))
