"""Exact quantiles of groups of any size, without holding a group in one task.

Equal values are counted first. Each group's values are then cut into ranges that hold about as many different values each; running totals
over a group's few ranges tell in which of them each wanted order statistic lies, and only there are the values themselves added up.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermogrid.operators.joins import broadcast_if_small

# Ranges that a group's values are cut into.
RANGES = 64


def exact_quantiles(df: DataFrame, keys: Sequence[str], value: str, probabilities: dict[str, float], ranges: int = RANGES) -> DataFrame:
    """`keys` and one column for each entry of `probabilities`: the quantile of `value`, NULL for a group without known values.

    Linear interpolation between the order statistics around position (n-1)p, counting from 0. NULL values are left out. Equals Spark's
    `percentile`. NULL is a key like any other.
    """
    counts = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_count"))
    return quantiles_of_counts(counts, keys, value, "_count", probabilities, ranges)


def quantiles_of_counts(counted: DataFrame, keys: Sequence[str], value: str, n: str, probabilities: dict[str, float], ranges: int = RANGES) -> DataFrame:
    """As `exact_quantiles`, of rows given once for each key and value with the number `n` of their occurrences."""
    group = F.struct(*keys).alias("_group")
    counts = counted.where(F.col(value).isNotNull()).select(group, F.col(value).cast("double").alias("_v"), F.col(n).alias("_n"))
    cuts = counts.groupBy("_group").agg(F.percentile_approx("_v", [i / ranges for i in range(1, ranges)], 10 * ranges).alias("_cuts"))
    ranged = counts.join(broadcast_if_small(cuts), "_group").select(
        "_group", "_v", "_n", F.size(F.filter("_cuts", lambda c: c < F.col("_v"))).alias("_range"))

    in_order = Window.partitionBy("_group").orderBy("_range")
    totals = ranged.groupBy("_group", "_range").agg(F.sum("_n").alias("_size"))
    totals = totals.withColumns({"_before": F.sum("_size").over(in_order) - F.col("_size"), "_all": F.sum("_size").over(Window.partitionBy("_group"))})
    wanted = F.explode(F.array(*[F.struct(F.lit(name).alias("name"), F.lit(float(p)).alias("p")) for name, p in probabilities.items()]))
    places = totals.select("_group", "_range", "_before", "_size", "_all", wanted.alias("_w")).select(
        "_group", "_range", "_before", "_size", "_w.name", ((F.col("_all") - 1) * F.col("_w.p")).alias("_at"))
    places = places.select("*", F.explode(F.array(F.floor("_at"), F.ceil("_at"))).alias("_index")).where("_index >= _before and _index < _before + _size").distinct()

    within = Window.partitionBy("_group", "_range").orderBy("_v")
    needed = ranged.join(broadcast_if_small(places.select("_group", "_range", "_before").distinct()), ["_group", "_range"])
    running = needed.withColumn("_last", F.col("_before") + F.sum("_n").over(within))
    hit = running.drop("_before").join(broadcast_if_small(places.drop("_before", "_size")), ["_group", "_range"]).where("_index < _last and _index >= _last - _n")
    low, high = F.min("_v"), F.max("_v")
    between = (F.ceil("_at") - F.col("_at")) * low + (F.col("_at") - F.floor("_at")) * high
    found = hit.groupBy("_group", "name", "_at").agg(F.when(low == high, low).otherwise(between).alias("quantile"))
    columns = [F.max(F.when(F.col("name") == name, F.col("quantile"))).alias(name) for name in probabilities]
    known = found.groupBy("_group").agg(*columns)
    return counted.select(group).distinct().join(known, "_group", "left").select("_group.*", *probabilities)
