"""Reports over daily series: thresholds, exposure, agreement between definitions and between mapping methods."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermogrid.functions.values import dept_of
from thermogrid.functions.weighted import weighted_mean_strict
from thermogrid.operators import areal as A
from thermogrid.operators import episodes as E
from thermogrid.operators import heat as H
from thermogrid.operators.joins import broadcast_if_small
from thermogrid.operators.quantiles import exact_quantiles
from thermogrid.plans import heatwaves as HW
from thermogrid.plans import weather as W
from thermogrid.plans.mapping import assign_cell_query
from thermogrid.session import materialize
from thermogrid.sources.tables import Layers

DEFINITIONS = HW.YEARLY_FLAGS


def flag_runs(series: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Runs of equal peak, start and interruption flags per area and summer. Rows of one code and date count as one, with their highest mean."""
    days = H.with_year(series.groupBy("pmsi23_code", "date").agg(F.max("temp_mean").alias("temp_mean")))
    flags = H.mf_flags(H.with_dept_thresholds(days, "pmsi23_code", thresholds, ["p99_5_tmean", "p97_5_tmean", "p95_tmean"]))
    long = flags.unpivot(["pmsi23_code", "year", "date"], ["spic", "sdeb", "sint"], "flag", "value")
    return E.run_lengths(long, "value", ["pmsi23_code", "year", "flag"]).select("pmsi23_code", "year", "flag", "value", "start_date", "end_date", "n_days")


def department_days(series: DataFrame) -> DataFrame:
    """Population-weighted daily values per department from distinct area rows; an unknown value or population that matters makes them unknown."""
    return series.distinct().groupBy(dept_of("pmsi23_code").alias("dpt"), "date").agg(*[weighted_mean_strict(c, "ptot").alias(c) for c in A.DAILY_VALUES])


def alert_thresholds(raw: DataFrame, grid_points: DataFrame, first_year: int | None = None, last_year: int | None = None) -> DataFrame:
    """Both threshold tables anew from the record of these years (default: all), per department.

    ibm_min and ibm_max: the 99.5 % quantile, over June to August, of three-day means of the department's lowest and highest temperatures; the
    others are quantiles of its daily mean over the whole year. Days without all three values have no three-day mean.
    """
    rows = W.with_grid_points(W.parsed_rows(raw, months=None).distinct(), grid_points)
    if first_year is not None:
        rows = rows.where(F.col("year") >= first_year)
    if last_year is not None:
        rows = rows.where(F.col("year") <= last_year)
    temperatures = ["t_q", "tinf_h_q", "tsup_h_q"]
    means = [F.avg(c).alias(c) for c in temperatures]
    departments = broadcast_if_small(grid_points.where("num_dep is not null").select("num_maille", F.col("num_dep").alias("dpt")))
    days = rows.groupBy("num_maille", "date").agg(*means).join(departments, "num_maille").groupBy("dpt", "date").agg(*means)
    w = E.series_window(["dpt"])
    summer = F.month("date").between(6, 8)
    values = {"t_q": F.col("t_q")} | {c: F.when(summer, E.rolling_mean_right(c, w)) for c in temperatures[1:]}
    long = days.select("dpt", *[v.alias(c) for c, v in values.items()]).unpivot("dpt", temperatures, "variable", "value")
    levels = exact_quantiles(long, ["dpt", "variable"], "value", {"p99_5": 0.995, "p97_5": 0.975, "p95": 0.95})
    of = lambda variable, level: F.max(F.when(F.col("variable") == variable, F.col(level)))
    return levels.groupBy("dpt").agg(
        of("tinf_h_q", "p99_5").alias("ibm_min"), of("tsup_h_q", "p99_5").alias("ibm_max"), of("t_q", "p99_5").alias("p99_5_tmean"),
        of("t_q", "p97_5").alias("p97_5_tmean"), of("t_q", "p95").alias("p95_tmean"))


def heat_exposure(table: DataFrame, commune_codes: DataFrame, commune_population: DataFrame) -> DataFrame:
    """Person-days of heatwave per department, year and definition, from the wide heatwave `table`.

    Flags are added up per area and year first; the population of an area is that of its municipalities.
    """
    people = A.code_map(commune_codes).join(broadcast_if_small(commune_population), F.col("com23_code") == F.col("com"), "left")
    people = people.groupBy("pmsi23_code").agg(F.coalesce(F.sum("ptot"), F.lit(0)).alias("people"))
    yearly = H.with_year(table).groupBy("pmsi23_code", "year").agg(*[F.count_if(F.col(c) == 1).alias(c) for c in DEFINITIONS])
    yearly = yearly.join(broadcast_if_small(people), "pmsi23_code", "left").fillna(0, ["people"])
    long = yearly.withColumn("dpt", dept_of("pmsi23_code")).unpivot(["dpt", "year", "people"], DEFINITIONS, "definition", "days")
    return long.groupBy("dpt", "year", "definition").agg(
        F.sum("days").alias("area_days"), F.sum(F.col("days") * F.col("people")).alias("person_days"), F.sum("people").alias("population"),
    ).withColumn("days_per_person", F.try_divide(F.col("person_days").cast("double"), F.col("population")))


def definition_agreement(table: DataFrame) -> DataFrame:
    """How many area days each pair of heatwave definitions agrees on: always one row for each pair.

    The rows are counted by their pattern of flags once, however many pairs there are.
    """
    patterns = table.groupBy(*[F.coalesce(F.col(c) == 1, F.lit(False)).alias(c) for c in DEFINITIONS]).agg(F.count(F.lit(1)).alias("n"))
    counted = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))
    pairs = [F.struct(F.lit(a).alias("definition_a"), F.lit(b).alias("definition_b"), counted(F.col(a) & F.col(b)).alias("n_both"),
                      counted(F.col(a) & ~F.col(b)).alias("n_a_only"), counted(~F.col(a) & F.col(b)).alias("n_b_only"), counted(~F.col(a) & ~F.col(b)).alias("n_neither"))
             for a, b in combinations(DEFINITIONS, 2)]
    rows = patterns.agg(F.array(*pairs).alias("pairs")).select(F.explode("pairs").alias("p")).select("p.*")
    return rows.withColumn("overlap", F.try_divide(F.col("n_both").cast("double"), F.col("n_both") + F.col("n_a_only") + F.col("n_b_only")))


def compare_methods(centroid: DataFrame, overlay: DataFrame) -> DataFrame:
    """Per area code, how far daily means of two mapping methods lie apart. Tables match on code and date, NULL matching NULL."""
    a, b = (df.select("pmsi23_code", "date", F.col("temp_mean").alias(name), F.lit(True).alias(f"in_{name}")) for df, name in ((centroid, "a"), (overlay, "b")))
    a, b = a.alias("a"), b.alias("b")
    same = F.col("a.pmsi23_code").eqNullSafe(F.col("b.pmsi23_code")) & F.col("a.date").eqNullSafe(F.col("b.date"))
    rows = a.join(b, same, "full").select(F.coalesce("a.pmsi23_code", "b.pmsi23_code").alias("pmsi23_code"), "in_a", "in_b", "a.a", "b.b")
    both = F.col("a").isNotNull() & F.col("b").isNotNull()
    difference = F.abs(F.col("a") - F.col("b"))
    difference = F.when(difference < 1e-6, 0.0).otherwise(difference)
    return rows.groupBy("pmsi23_code").agg(
        F.count_if(F.col("in_a") & F.col("in_b")).alias("n_both"), F.count_if(F.col("in_b").isNull()).alias("n_centroid_only"),
        F.count_if(F.col("in_a").isNull()).alias("n_overlay_only"), F.count_if(both).alias("n_compared"),
        F.avg(F.when(both, F.col("a"))).alias("mean_centroid"), F.avg(F.when(both, F.col("b"))).alias("mean_overlay"),
        F.avg(difference).alias("mean_abs_diff"), F.max(difference).alias("max_abs_diff"))


def matched_control_days(table: DataFrame) -> DataFrame:
    """Each heat-exposed area day (heatwave on the day or the one before) with the unexposed days of its area, year, month and weekday."""
    flags = HW.lag_dilate_table(table).select("pmsi23_code", "date", "hw_mff_l01")
    days = table.select("pmsi23_code", "date", "temp_mean").join(flags, ["pmsi23_code", "date"])
    days = days.withColumns({"year": F.year("date"), "month": F.month("date"), "weekday": F.dayofweek("date")})
    side = lambda exposed, name: days.where(F.col("hw_mff_l01") == exposed).select(
        "pmsi23_code", "year", "month", "weekday", F.col("date").alias(f"{name}_date"), F.col("temp_mean").alias(f"temp_{name}"))
    return side(1, "exposed").join(side(0, "control"), ["pmsi23_code", "year", "month", "weekday"], "left").select(
        "pmsi23_code", "exposed_date", "control_date", "temp_exposed", "temp_control")


# ---------------------------------------------------------------------------------------------------------------
# Jobs over a data folder


def run_lengths_query(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Layers(spark, data_dir)
    return flag_runs(t.area_series, t.mf_thresholds)


def weighted_mean_strict_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return department_days(Layers(spark, data_dir).area_series)


def alert_thresholds_query(spark: SparkSession, data_dir: str, first_year: int | None = None, last_year: int | None = None) -> DataFrame:
    t = Layers(spark, data_dir)
    return alert_thresholds(t.weather_grid_raw, t.grid_points, first_year, last_year)


def heat_exposure_by_department_query(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Layers(spark, data_dir)
    return heat_exposure(HW.heatwave_all_query(spark, data_dir), t.commune_codes, t.commune_population)


def definition_agreement_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return definition_agreement(HW.heatwave_all_query(spark, data_dir))


def compare_mapping_methods_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both methods work on one stored copy of the clean weather."""
    t = Layers(spark, data_dir)
    clean = materialize(W.clean_weather(t.weather_grid_raw, t.grid_points))
    centroid = A.area_daily(A.centroid_daily(assign_cell_query(spark, data_dir), clean), t.commune_codes, t.commune_population)
    municipal = A.weighted_overlay_daily(clean, A.overlay_weights(t.grid_cells, t.municipalities), A.municipal_day_tasks(t.weather_grid_raw))
    return compare_methods(centroid, A.area_daily(municipal, t.commune_codes, t.commune_population, {c: c for c in A.DAILY_VALUES}))


def matched_control_days_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return matched_control_days(materialize(HW.heatwave_all_query(spark, data_dir)))
