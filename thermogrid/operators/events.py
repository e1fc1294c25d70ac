"""Events that spread over neighbouring grid points and days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermogrid.operators.components import components
from thermogrid.operators.filling import SPACING
from thermogrid.operators.joins import broadcast_if_small
from thermogrid.operators.spatial import points_in_rects
from thermogrid.session import materialize, store


def neighbour_pairs(points: DataFrame, reach: float = SPACING) -> DataFrame:
    """num_maille and near: every two different points at most `reach` apart in a straight line, once, `near` being the larger."""
    around = points.select("num_maille", F.col("lambx").alias("x"), F.col("lamby").alias("y"), *[
        (F.col(c) + d * reach).alias(f"{c[-1]}{end}") for c in ("lambx", "lamby") for end, d in (("min", -1), ("max", 1))])
    other = points.select(F.col("num_maille").alias("near"), "lambx", "lamby")
    distance = (F.col("lambx") - F.col("x")) ** 2 + (F.col("lamby") - F.col("y")) ** 2
    return points_in_rects(other, "lambx", "lamby", around, reach).where((F.col("num_maille") < F.col("near")) & (distance <= reach**2)).select("num_maille", "near")


def events(hot: DataFrame, points: DataFrame, reach: float = SPACING) -> DataFrame:
    """One row per event: start_date, first_maille, end_date, n_cells, cell_days, max_cells, peak_temp.

    `hot` has num_maille, date and temp, one row for each hot day of a grid point. Hot days belong together if they follow each other at one
    point or fall on one date at points at most `reach` apart, directly or through others, however far the event reaches. Days of a point in an
    unbroken run are one node, named by its first date and the point, so the smallest name in an event is the event's key. Points
    missing in `points` have no neighbours; an unknown temp never is the peak.
    """
    in_order = Window.partitionBy("num_maille").orderBy("date")
    runs = hot.withColumn("_gap", F.date_sub("date", F.row_number().over(in_order)))
    first = F.min("date").over(Window.partitionBy("num_maille", "_gap"))
    days = store(runs.select("num_maille", "date", "temp", F.struct(first.alias("start_date"), F.col("num_maille").alias("first_maille")).alias("run")), "hot-days")

    pairs = materialize(neighbour_pairs(points, reach))
    beside = days.join(broadcast_if_small(pairs), "num_maille").select(F.col("near").alias("num_maille"), "date", F.col("run").alias("other"))
    linked = components(beside.join(days, ["num_maille", "date"]).select("run", "other"))

    members = days.join(linked.withColumnRenamed("node", "run"), "run", "left").select("num_maille", "date", "temp", F.coalesce("component", "run").alias("event"))
    members = store(members, "event-days")
    daily = members.groupBy("event", "date").agg(F.count(F.lit(1)).alias("n"), F.max("temp").alias("temp"))
    spans = daily.groupBy("event").agg(F.max("date").alias("end_date"), F.sum("n").alias("cell_days"), F.max("n").alias("max_cells"), F.max("temp").alias("peak_temp"))
    cells = members.select("event", "num_maille").distinct().groupBy("event").agg(F.count(F.lit(1)).alias("n_cells"))
    return spans.join(cells, "event").select("event.start_date", "event.first_maille", "end_date", "n_cells", "cell_days", "max_cells", "peak_temp")
