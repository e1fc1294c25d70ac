"""Year-by-year build of the area daily table that a stopped run can resume.

Layout below `out_path`:
    inputs-*/year=YYYY/ ...    area daily rows of one year (Hive partition; NULL dates in the default partition)
    _finished/                 one small JSON record per finished unit (a year, or the NULL-date part)
    _work/clean_weather/       the clean weather, written once, partitioned by year
    _work/assignments/         municipality -> grid cell assignments, written once
    _work/*_done/              completion records of the two work tables
    _inputs/                   the state of the input layers that the build belongs to

Every record names the state of the inputs it was made from. When a layer has changed, earlier records no longer count and
their units are built anew.

A unit is written with dynamic partition overwrite (only its own partition is replaced, so a half-written
unit from a stopped run is replaced whole) and recorded as finished only after its write committed. A restart
skips recorded units. Readers go through `read_area_daily_build`, which shows finished units only, so a
partial year is never visible as finished. Folders starting with '_' are ignored by Spark's file listing.

Scale: the weather is parsed and deduplicated once; each unit then reads one year partition of the clean table
(partition pruning) and joins the small broadcast assignment table, so the work per unit is proportional to
that year's rows.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thermogrid.operators import areal as A
from thermogrid.operators.spatial import filter_grid
from thermogrid.plans.mapping import municipality_centroids_query
from thermogrid.plans.weather import clean_weather
from thermogrid.session import input_version, new_run_folder
from thermogrid.sources.tables import Layers

AREA_COLUMNS = ["pmsi23_code", "date", "temp_mean", "temp_max", "temp_min", "wind", "hum"]
NULL_UNIT = "null"
_RECORD = T.StructType([T.StructField("unit", T.StringType()), T.StructField("inputs", T.StringType())])


def _records(spark: SparkSession, path: str, inputs: str) -> set[str]:
    """Units recorded under `path` for this state of the inputs (a handful of rows: one per year)."""
    try:
        return {r.unit for r in spark.read.schema(_RECORD).json(path).collect() if r.inputs == inputs}
    except AnalysisException:
        return set()


def _record(spark: SparkSession, path: str, unit: str, inputs: str, mode: str = "append") -> None:
    spark.createDataFrame([(unit, inputs)], _RECORD).coalesce(1).write.mode(mode).json(path)


def _current(spark: SparkSession, out_path: str) -> str:
    """The state of the inputs that the build at `out_path` belongs to; empty before the first build."""
    try:
        return next((r.inputs for r in spark.read.schema(_RECORD).json(f"{out_path}/_inputs").collect()), "")
    except AnalysisException:
        return ""


def _rows(out_path: str, inputs: str) -> str:
    """Rows made from different inputs lie apart, so a unit that has become empty leaves no old rows behind."""
    return f"{out_path}/inputs-{inputs[:16]}"


def _once(spark: SparkSession, table: str, inputs: str, build, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write `build()` to `table` unless it was completed for these inputs; return the written table."""
    rows, done = build(), f"{table}_done"
    if "done" not in _records(spark, done, inputs):
        _record(spark, done, "unfinished", inputs, mode="overwrite")
        rows.write.mode("overwrite").partitionBy(*partition_by).parquet(table)
        _record(spark, done, "done", inputs)
    return spark.read.schema(rows.schema).parquet(table)


def _write_unit(rows: DataFrame, out_path: str) -> None:
    (rows.select(*AREA_COLUMNS, F.year("date").alias("year"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("year").parquet(out_path))


def build_area_daily_by_year(spark: SparkSession, data_dir: str, out_path: str,
                             stop_after: int | None = None) -> list[str]:
    """Build (or resume) the table; returns the units written by this call.

    `stop_after` ends the call after that many units, as an operator may stop a long run.
    """
    t = Layers(spark, data_dir)
    work, finished_path = f"{out_path}/_work", f"{out_path}/_finished"
    inputs = input_version(spark, t.weather_grid_raw, t.grid_points, t.grid_cells, t.municipalities, t.pop_squares,
                           t.commune_codes, t.commune_population)
    if _current(spark, out_path) != inputs:
        _record(spark, f"{out_path}/_inputs", "all", inputs, mode="overwrite")
    clean = _once(spark, f"{work}/clean_weather", inputs,
                  lambda: clean_weather(t.weather_grid_raw, t.grid_points), ("year",))
    assigned = _once(spark, f"{work}/assignments", inputs,
                     lambda: A.assign_cell(municipality_centroids_query(spark, data_dir), filter_grid(t.grid_cells)))
    years = sorted(r.year for r in clean.select("year").distinct().collect() if r.year is not None)
    units = [str(y) for y in years] + [NULL_UNIT]
    finished = _records(spark, finished_path, inputs)
    written: list[str] = []
    for unit in units:
        if unit in finished:
            continue
        if stop_after is not None and len(written) >= stop_after:
            break
        if unit == NULL_UNIT:
            muni = A.centroid_daily_unmatched(assigned, clean.select(F.col("num_maille").alias("maille")))
        else:
            muni = A.centroid_daily_matched(assigned, clean.where(F.col("year") == int(unit)))
        _write_unit(A.area_daily(muni, t.commune_codes, t.commune_population), _rows(out_path, inputs))
        _record(spark, finished_path, unit, inputs)
        written.append(unit)
    return written


def read_area_daily_build(spark: SparkSession, out_path: str) -> DataFrame:
    """The finished units of a build, with the area daily columns."""
    inputs = _current(spark, out_path)
    finished = _records(spark, f"{out_path}/_finished", inputs)
    years = [int(u) for u in finished if u != NULL_UNIT]
    try:
        table = spark.read.parquet(_rows(out_path, inputs))
    except AnalysisException:
        return spark.createDataFrame([], "pmsi23_code string, date date, temp_mean double, temp_max double, "
                                         "temp_min double, wind double, hum double")
    keep = F.col("year").isin(years) if years else F.lit(False)
    if NULL_UNIT in finished:
        keep = keep | F.col("year").isNull()
    return table.where(keep).select(*AREA_COLUMNS)


def resumable_area_build_query(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    out = out_path or new_run_folder(spark, "area_daily_by_year")
    build_area_daily_by_year(spark, data_dir, out)
    return read_area_daily_build(spark, out)
