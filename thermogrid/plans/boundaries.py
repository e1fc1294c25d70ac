"""What a revised municipal boundary layer changes, and where places lie on it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermogrid.functions import geometry as G
from thermogrid.functions.weighted import weighted_mean_skip_missing
from thermogrid.operators import areal as A
from thermogrid.operators import spatial as S
from thermogrid.operators.joins import broadcast_derived, broadcast_if_small
from thermogrid.operators.nearest import locate_points
from thermogrid.operators.polygon_overlay import overlay_polygons, weight_in_overlaps
from thermogrid.plans import weather as W
from thermogrid.plans.jobs import write_table
from thermogrid.session import materialize, new_run_folder
from thermogrid.sources.tables import Layers

MUNICIPALITY_BIN = 8000.0  # metres
# Cells off the coast that border municipalities need, and cells that belong to none.
EXTRA_CELLS, LEFT_OUT_CELLS = (1315,), (168, 940, 5246, 9651)


def _outlines(layer: DataFrame) -> DataFrame:
    """Metropolitan rows of a boundary layer; rows equal in code and outline count once."""
    return A.filter_metropolitan(layer).select("insee_com", "geom").distinct()


def _zero_below(value, least: float):
    return F.when(value < least, 0.0).otherwise(value)


def boundary_impact(old: DataFrame, new: DataFrame, cells: DataFrame, clean: DataFrame, include: Sequence[int] = EXTRA_CELLS,
                    exclude: Sequence[int] = LEFT_OUT_CELLS, tasks: int | None = None) -> DataFrame:
    """Area, shift of the centre and area-weighted daily temperature of each municipality on two boundary layers.

    One pass over the weather serves both layers: each pair of cell and municipality carries its weight on either.
    """
    def measured(layer: DataFrame, side: str) -> DataFrame:
        m = _outlines(layer).select("insee_com", G.geometry_moments("geom").alias("m"))
        sums = m.groupBy("insee_com").agg(*[F.sum(f"m.{c}").alias(c) for c in ("a", "mx", "my")])
        return sums.select("insee_com", F.col("a").alias(f"area_{side}"), F.try_divide("mx", "a").alias(f"x_{side}"), F.try_divide("my", "a").alias(f"y_{side}"))

    weight = lambda layer, side: A.overlay_weights(cells, layer, include, exclude).select(F.col("maille").alias("num_maille"), "insee_com", F.col("weight_fraction").alias(side))
    weights = broadcast_derived(weight(old, "w_old").join(weight(new, "w_new"), ["num_maille", "insee_com"], "full"))
    daily = A.by_municipal_day(clean.select("num_maille", "date", "t_q").join(weights, "num_maille"), tasks).groupBy("insee_com", "date").agg(
        weighted_mean_skip_missing("t_q", "w_old").alias("old"), weighted_mean_skip_missing("t_q", "w_new").alias("new"))
    temperatures = daily.where("old is not null and new is not null").groupBy("insee_com").agg(
        F.count(F.lit(1)).alias("n_days"), F.avg("old").alias("mean_old"), F.avg("new").alias("mean_new"),
        F.max(_zero_below(F.abs(F.col("old") - F.col("new")), 1e-6)).alias("max_abs_diff"))
    shapes = measured(old, "old").join(measured(new, "new"), "insee_com", "full")
    shift = F.sqrt((F.col("x_new") - F.col("x_old")) ** 2 + (F.col("y_new") - F.col("y_old")) ** 2)
    return shapes.join(temperatures, "insee_com", "left").select(
        "insee_com", "area_old", "area_new", _zero_below(shift, 1e-3).alias("shift"), F.coalesce("n_days", F.lit(0)).cast("long").alias("n_days"),
        "mean_old", "mean_new", "max_abs_diff")


def population_shares(old: DataFrame, new: DataFrame, pop_squares: DataFrame, commune_population: DataFrame, least_area: float = 1.0) -> DataFrame:
    """The official inhabitants of each old municipality dealt to the new ones that cover it, by where people live.

    Where nobody lives, the area decides. The shares of an old municipality add up to its official number, which is NULL if unknown.
    """
    a, b = _outlines(old).withColumnRenamed("insee_com", "insee_old"), _outlines(new).withColumnRenamed("insee_com", "insee_new")
    key = ["insee_old", "insee_new"]
    common = overlay_polygons(a, "insee_old", b, "insee_new", MUNICIPALITY_BIN).where(F.col("area") > least_area).select(*key, "area")
    squares = S.with_bbox(pop_squares.select("ind_c", "geom")).drop("geom")
    people = weight_in_overlaps(a, "insee_old", b, "insee_new", squares, "ind_c", A.SQUARE_BIN)
    parts = materialize(common.join(people, key, "left").select(*key, "area", _zero_below(F.coalesce("ind_c", F.lit(0.0)), 1e-3).alias("people")))
    whole = parts.groupBy("insee_old").agg(F.sum("people").alias("_people"), F.sum("area").alias("_area"))
    official = commune_population.select(F.col("com").alias("insee_old"), F.col("ptot").alias("_official"))
    share = F.when(F.col("_people") > 0, F.try_divide("people", "_people")).otherwise(F.col("area") / F.col("_area"))
    return parts.join(broadcast_if_small(whole), "insee_old").join(broadcast_if_small(official), "insee_old", "left").select(*key, "area", "people", (F.col("_official") * share).alias("ptot"))


def locate_grid_points(points: DataFrame, layer: DataFrame, commune_codes: DataFrame, commune_population: DataFrame) -> DataFrame:
    """The inhabited municipality and area code that each grid point lies in, or the nearest, with its distance in metres."""
    codes = A.code_map(commune_codes).groupBy(F.col("com23_code").alias("insee_com")).agg(F.min("pmsi23_code").alias("pmsi23_code")).where("pmsi23_code is not null")
    inhabited = layer.join(broadcast_if_small(codes), "insee_com", "left_semi").join(broadcast_if_small(commune_population.select(F.col("com").alias("insee_com"))), "insee_com", "left_semi")
    places = points.select("num_maille", (F.col("lambx") * 100).alias("x"), (F.col("lamby") * 100).alias("y"))
    located = locate_points(places, ["num_maille"], "x", "y", inhabited, "insee_com", MUNICIPALITY_BIN)
    return located.join(broadcast_if_small(codes), "insee_com", "left").select("num_maille", "insee_com", "pmsi23_code", "distance")


# ---------------------------------------------------------------------------------------------------------------
# Jobs over a data folder


def boundary_update_impact_query(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Layers(spark, data_dir)
    return boundary_impact(t.municipalities, t.municipalities_revised, t.grid_cells, W.clean_weather(t.weather_grid_raw, t.grid_points),
                           tasks=A.municipal_day_tasks(t.weather_grid_raw))


def population_on_revised_boundaries_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stores the shares, and the estimated population of each revised municipality beside them."""
    t = Layers(spark, data_dir)
    folder = out_dir or new_run_folder(spark, "revised_population")
    shares = write_table(population_shares(t.municipalities, t.municipalities_revised, t.pop_squares, t.commune_population), f"{folder}/population_shares")
    write_table(shares.groupBy(F.col("insee_new").alias("insee_com")).agg(F.sum("ptot").alias("ptot")), f"{folder}/revised_population")
    return shares


def locate_grid_points_query(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Layers(spark, data_dir)
    return locate_grid_points(t.grid_points, t.municipalities_revised, t.commune_codes, t.commune_population)
