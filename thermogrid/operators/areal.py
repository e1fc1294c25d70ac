"""Mapping grid weather to municipalities and health-area codes.

Two mapping methods:
* area-weighted overlay: each grid cell's share of a municipality is its overlapping area; municipal daily
  values are weighted means of the cells' values (missing values skipped);
* population centroid: each municipality takes the values of the grid cell holding the centre of its most
  populated 200 m square piece.
Municipal values then roll up to health-area codes as population-weighted means (strict: an unknown value with a
non-zero weight makes the area value unknown).

Joins against lookups (weights, centroids, code map, population) broadcast the lookup behind a size check; the
daily weather side is never broadcast. Aggregations are SUM/MAX/MIN based, so they combine map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermogrid.functions.geometry import point_rect_distance
from thermogrid.functions.values import dept_of, is_metropolitan_code, is_overseas_code
from thermogrid.functions.weighted import weighted_mean_skip_missing, weighted_mean_strict
from thermogrid.operators import spatial as S
from thermogrid.operators.joins import broadcast_derived, broadcast_if_small
from thermogrid.operators.nearest import nearest_features
from thermogrid.session import materialize

CELL_BIN = 8000.0  # metres: one 8 km grid cell
SQUARE_BIN = 2000.0  # metres: 10 x 10 population squares per bin
MIN_PIECE_AREA = 20000.0  # m²: a piece must cover half a 200 m square to stand for where people live
# Municipalities too small for any piece of that size: their top-ranked piece is accepted.
SMALL_MUNICIPALITY_EXCEPTIONS = ("66223", "33103")

# Raw weather rows for each task that sums municipal days: what a task holds in memory stays the same as the weather grows.
# Not fewer: from 200 tasks on, those that deal the rows out hold them in memory to sort them.
WEATHER_ROWS_PER_TASK = 3_000_000

# Output variable <- source column, for municipal and area daily values.
DAILY_VALUES = {"temp_mean": "t_q", "temp_max": "tsup_h_q", "temp_min": "tinf_h_q", "wind": "ff_q", "hum": "hu_q"}


def filter_metropolitan(municipalities: DataFrame) -> DataFrame:
    """Mainland and island municipalities (overseas prefixes 96-98 dropped), with their department."""
    return municipalities.where(is_metropolitan_code("insee_com")).select(
        "insee_com", "nom", dept_of("insee_com").alias("dept"), "geom"
    )


def territory_cells(cells: DataFrame, include: Sequence[int] = (), exclude: Sequence[int] = ()) -> DataFrame:
    kept = S.filter_grid(cells, list(include))
    if exclude:
        kept = kept.where(~F.col("maille").isin(list(exclude)))
    return kept


def cell_rects(cells: DataFrame) -> DataFrame:
    return S.with_bbox(cells.select("maille", "geom")).drop("geom")


def overlay_weights(cells: DataFrame, municipalities: DataFrame, include: Sequence[int] = (),
                    exclude: Sequence[int] = (), bin_size: float = CELL_BIN) -> DataFrame:
    """Per (maille, insee_com): overlapping area (location_num, m²) and its share of the municipality's total.

    Shares of a municipality sum to 1 even when part of it lies off the grid.
    """
    rects = cell_rects(territory_cells(cells, include, exclude))
    munis = filter_metropolitan(municipalities).select("insee_com", "geom").distinct()
    pieces = S.overlay_rect_pieces(munis, ["insee_com"], rects, ["maille"], bin_size)
    total = F.sum("area").over(Window.partitionBy("insee_com"))
    return pieces.select(
        "maille", "insee_com", F.col("area").alias("location_num"), (F.col("area") / total).alias("weight_fraction")
    )


def municipal_day_tasks(raw: DataFrame) -> int:
    """How many tasks the municipal days of a raw weather table are dealt to. Only the row counts stored with the table's files are read."""
    return max(raw.sparkSession.sparkContext.defaultParallelism, raw.count() // WEATHER_ROWS_PER_TASK)


def by_municipal_day(rows: DataFrame, tasks: int | None = None) -> DataFrame:
    """`rows` dealt to tasks by municipality and day, to be aggregated there.

    A cell's row counts for several municipalities, and a task that cleans weather holds few rows of one municipal day. Partial sums
    there would be more than the rows they come from, and all in memory at once. Without `tasks` (see `municipal_day_tasks`), their number
    is the session's, however many rows there are.
    """
    keys = ["insee_com", "date"]
    return rows.repartition(tasks, *keys) if tasks else rows.repartition(*keys)


def weighted_overlay_daily(clean: DataFrame, weights: DataFrame, tasks: int | None = None) -> DataFrame:
    """Area-weighted municipal daily values from every clean row of the overlapping cells."""
    w = broadcast_derived(weights.select(F.col("maille").alias("num_maille"), "insee_com", "weight_fraction"))
    rows = clean.select("num_maille", "date", *DAILY_VALUES.values()).join(w, "num_maille")
    return by_municipal_day(rows, tasks).groupBy("insee_com", "date").agg(*[
        weighted_mean_skip_missing(src, "weight_fraction").alias(dst) for dst, src in DAILY_VALUES.items()
    ])


def dept_regions(cells: DataFrame) -> DataFrame:
    """Region of each department: code_reg of its cell with the smallest id."""
    return cells.where(F.col("code_dept").isNotNull()).groupBy("code_dept").agg(
        F.min_by("code_reg", "maille").alias("code_reg")
    )


def attach_region(daily: DataFrame, cells: DataFrame) -> DataFrame:
    regions = broadcast_if_small(dept_regions(cells))
    with_dept = daily.withColumn("dept", dept_of("insee_com"))
    return with_dept.join(regions, with_dept.dept == regions.code_dept, "left").drop("code_dept")


def population_pieces(pop_squares: DataFrame, municipalities: DataFrame, with_centroid: bool = False,
                      bin_size: float = SQUARE_BIN) -> DataFrame:
    """(insee_com, id_inspire, ind_c, area[, cx, cy]) for every square ∩ municipality of positive area."""
    munis = municipalities.distinct().select("insee_com", "geom")
    squares = S.with_bbox(pop_squares.select("id_inspire", "ind_c", "geom")).drop("geom")
    return S.overlay_rect_pieces(munis, ["insee_com"], squares, ["id_inspire", "ind_c"], bin_size, with_centroid)


def rank_pieces(pieces: DataFrame) -> DataFrame:
    """n_inters (pieces per municipality) and rank_pop (ind_c descending, ties by id_inspire)."""
    by_muni = Window.partitionBy("insee_com")
    order = Window.partitionBy("insee_com").orderBy(F.col("ind_c").desc(), F.col("id_inspire").asc())
    return pieces.withColumn("n_inters", F.count(F.lit(1)).over(by_muni)).withColumn(
        "rank_pop", F.row_number().over(order)
    )


def pop_centroid_pick(pieces: DataFrame, min_area: float = MIN_PIECE_AREA,
                      exceptions: Sequence[str] = SMALL_MUNICIPALITY_EXCEPTIONS) -> DataFrame:
    """The most populated large-enough piece per municipality (largest ind_c, then largest area; ties kept)."""
    ranked = rank_pieces(pieces)
    keep = (F.col("area") >= min_area)
    if exceptions:
        keep = keep | (F.col("insee_com").isin(list(exceptions)) & (F.col("rank_pop") == 1))
    best = Window.partitionBy("insee_com").orderBy(F.col("ind_c").desc(), F.col("area").desc())
    chosen = ranked.where(keep).withColumn("_r", F.rank().over(best)).where(F.col("_r") == 1).drop("_r")
    cols = ["insee_com", "id_inspire", "ind_c", "area", F.col("n_inters").cast("long").alias("n_inters"),
            F.col("rank_pop").cast("int").alias("rank_pop")]
    extra = [c for c in ("cx", "cy") if c in pieces.columns]
    return chosen.select(*cols, *extra)


def municipality_centroids(picked: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Population centroid point per chosen piece, with the municipality's (first) name."""
    names = municipalities.groupBy("insee_com").agg(F.min("nom").alias("nom"))
    return picked.join(broadcast_if_small(names), "insee_com", "left").select(
        "insee_com", "nom", "id_inspire", F.col("cx").alias("x"), F.col("cy").alias("y")
    )


def _inside_and_nearest(points: DataFrame, cells: DataFrame, bin_size: float) -> tuple[DataFrame, DataFrame | None]:
    """(points in a cell, points in none with their nearest cell and distance) for centroid points."""
    key = ["insee_com", "id_inspire"]
    rects = cell_rects(cells)
    # one row per municipality, used four times below: computed once
    pts = materialize(points.select(*key, "x", "y"))
    inside = S.points_in_rects(pts, "x", "y", rects, bin_size).select(
        *key, "x", "y", "maille", F.lit(False).alias("nearest"))
    outside = pts.join(inside.select(*key).distinct(), key, "left_anti")
    if outside.isEmpty() or rects.isEmpty():
        return inside, None
    corners = rects.withColumns({"at_x": F.col("xmin"), "at_y": F.col("ymin")})
    box = [F.col(c) for c in S.RECT_COLS]
    near = nearest_features(outside, key, "x", "y", corners, "maille", lambda x, y: point_rect_distance(x, y, *box), bin_size)
    near = near.join(outside, key).select(*key, "x", "y", "maille", F.lit(True).alias("nearest"), "distance")
    return inside, near


def assign_cell(points: DataFrame, cells: DataFrame, bin_size: float = CELL_BIN) -> DataFrame:
    """Grid cell(s) holding each point (closed squares, border points match every touching cell).

    Points in no cell get the nearest cell (distance to the square, ties to the smallest maille), flagged
    nearest = true.
    """
    inside, near = _inside_and_nearest(points, cells, bin_size)
    return inside if near is None else inside.unionByName(near.drop("distance"))


def nearest_cell_fallback(points: DataFrame, cells: DataFrame, bin_size: float = CELL_BIN) -> DataFrame:
    """Points lying in no cell, with the nearest cell and the distance to its square (m), for review."""
    _, near = _inside_and_nearest(points, cells, bin_size)
    if near is None:
        return points.sparkSession.createDataFrame(
            [], "insee_com string, id_inspire string, x double, y double, maille bigint, distance double")
    return near.select("insee_com", "id_inspire", "x", "y", "maille", "distance")


def overlay_pieces(cells: DataFrame, municipalities: DataFrame, bin_size: float = CELL_BIN) -> DataFrame:
    """Every territory cell ∩ metropolitan municipality piece of positive area, with both attribute sets."""
    rects = cell_rects(territory_cells(cells))
    munis = filter_metropolitan(municipalities).select("insee_com", "geom").distinct()
    pieces = S.overlay_rect_pieces(munis, ["insee_com"], rects, ["maille"], bin_size)
    cell_attrs = broadcast_if_small(territory_cells(cells).select("maille", "pays", "code_dept", "code_reg", "nature"))
    names = broadcast_if_small(filter_metropolitan(municipalities).groupBy("insee_com", "dept").agg(
        F.min("nom").alias("nom")))
    return pieces.join(cell_attrs, "maille").join(names, "insee_com").select(
        "maille", "pays", "code_dept", "code_reg", "nature", "insee_com", "nom", "dept", "area")


def centroid_daily_matched(assigned: DataFrame, clean: DataFrame) -> DataFrame:
    """Daily values of each assigned cell, for the cells that have clean rows.

    The assignments (one or a few rows per municipality) are the broadcast build side of an inner join, so the
    daily weather streams through without being shuffled.
    """
    a = broadcast_derived(assigned.select("insee_com", "maille"))
    w = clean.select("num_maille", "date", "year", "t_q", "tsup_h_q", "tinf_h_q", "ff_q", "hu_q")
    return w.join(a, w.num_maille == a.maille, "inner").select(
        "insee_com", "maille", "date", "year", "t_q", "tsup_h_q", "tinf_h_q", "ff_q", "hu_q")


def centroid_daily_unmatched(assigned: DataFrame, cells_with_rows: DataFrame) -> DataFrame:
    """One all-NULL row per assignment whose cell is not among `cells_with_rows` (column `maille`).

    The cell list is reduced to distinct cells (partial aggregation in every input partition) before the anti
    join, so only one row per cell and partition is shuffled.
    """
    have = cells_with_rows.select(F.col("maille").alias("_have")).distinct()
    lost = assigned.select("insee_com", "maille").join(have, F.col("maille") == F.col("_have"), "left_anti")
    return lost.select(
        "insee_com", "maille", F.lit(None).cast("date").alias("date"), F.lit(None).cast("int").alias("year"),
        *[F.lit(None).cast("double").alias(c) for c in ("t_q", "tsup_h_q", "tinf_h_q", "ff_q", "hu_q")],
    )


def centroid_daily(assigned: DataFrame, clean: DataFrame) -> DataFrame:
    """Daily values of each assigned cell; an assignment whose cell has no clean row gives one all-NULL row.

    The weather is read once: the matched rows are stored, and the assignments left without any row are found
    from them rather than from a second pass over the weather.
    """
    matched = materialize(centroid_daily_matched(assigned, clean))
    return matched.unionByName(centroid_daily_unmatched(assigned, matched))


def code_map(commune_codes: DataFrame) -> DataFrame:
    """Distinct (municipality, area code) pairs, overseas municipalities left out."""
    return commune_codes.where(~is_overseas_code("com23_code")).select("com23_code", "pmsi23_code").distinct()


def area_daily(muni_daily: DataFrame, commune_codes: DataFrame, commune_population: DataFrame,
               values: dict[str, str] | None = None) -> DataFrame:
    """Population-weighted daily values per area code (NULL code and NULL date are groups of their own).

    `values` maps output columns to municipal columns; by default the centroid-method columns (t_q...). Values
    from the area-weighted method already carry the output names: pass them mapped to themselves.
    """
    values = DAILY_VALUES if values is None else values
    cmap = broadcast_if_small(code_map(commune_codes))
    pop = broadcast_if_small(commune_population.select("com", "ptot"))
    rows = (
        muni_daily.join(cmap, muni_daily.insee_com == cmap.com23_code, "left")
        .join(pop, muni_daily.insee_com == pop.com, "left")
    )
    return rows.groupBy("pmsi23_code", "date").agg(*[
        weighted_mean_strict(src, "ptot").alias(dst) for dst, src in values.items()
    ])
