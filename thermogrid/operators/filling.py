"""Filling gaps of the daily grid from neighbouring points."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermogrid.operators.joins import broadcast_if_small
from thermogrid.operators.spatial import points_in_rects
from thermogrid.session import materialize

SPACING = 80.0  # hectometres between neighbouring grid points


def fill_from_neighbours(clean: DataFrame, values: list[str], reach: float = SPACING) -> DataFrame:
    """num_maille, date, `values` and n_filled for every grid point with rows in `clean` and every date in it.

    An unknown value, also of a day that the point lacks, becomes the mean of the known ones on that date at the points that lie within `reach` in
    both directions; NULL if there is none. Filled values fill no others, and known ones stay. Several rows of a point and date count as one, with
    the means of their known values.
    """
    days = materialize(clean.groupBy("num_maille", "lambx", "lamby", "date").agg(*[F.avg(c).alias(c) for c in values]))
    points = materialize(days.select("num_maille", "lambx", "lamby").distinct())
    # The list of dates grows with the length of the record only, not with the grid.
    dates = days.agg(F.collect_set("date").alias("dates")).select("dates").scalar()
    known = days.select("num_maille", "date", *values)
    grid = points.select("num_maille", dates.alias("dates")).select("num_maille", F.explode("dates").alias("date")).join(known, ["num_maille", "date"], "left")

    around = points.select("num_maille", *[(F.col(c) + d * reach).alias(f"{c[-1]}{end}") for c in ("lambx", "lamby") for end, d in (("min", -1), ("max", 1))])
    other = points.select(F.col("num_maille").alias("near"), "lambx", "lamby")
    pairs = points_in_rects(other, "lambx", "lamby", around, reach).where("near != num_maille").select("num_maille", "near")
    unknown = grid.where(F.greatest(*[F.col(c).isNull() for c in values])).select("num_maille", "date").join(broadcast_if_small(pairs), "num_maille")
    means = unknown.join(known.withColumnRenamed("num_maille", "near"), ["near", "date"]).groupBy("num_maille", "date").agg(*[F.avg(c).alias(f"_{c}") for c in values])
    filled = sum((F.col(c).isNull() & F.col(f"_{c}").isNotNull()).cast("int") for c in values)
    return grid.join(means, ["num_maille", "date"], "left").select("num_maille", "date", *[F.coalesce(c, f"_{c}").alias(c) for c in values], filled.alias("n_filled"))
