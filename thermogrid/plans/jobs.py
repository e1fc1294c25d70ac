"""Production jobs: each computes a deliverable, writes it where later runs and users read it, and returns the
written table read back (so callers continue from stored files, not from the whole upstream plan).

Every job takes the input folder and an output folder; without one, a fresh folder below the cluster's shared
folder (`spark.checkpoint.dir`) is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermogrid.operators import areal as A
from thermogrid.operators import heat as H
from thermogrid.operators.spatial import filter_grid
from thermogrid.plans import heatwaves as HW
from thermogrid.plans import layers as L
from thermogrid.plans import mapping as M
from thermogrid.plans import weather as W
from thermogrid.session import input_version, new_run_folder
from thermogrid.sources.tables import Layers


def _folder(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return f"{out_dir.rstrip('/')}/{name}" if out_dir else new_run_folder(spark, name)


def write_table(df: DataFrame, path: str, by_year: bool = False, mode: str = "overwrite") -> DataFrame:
    """Write `df` as Parquet (by_year: partitioned by the year of `date`, or by its `year` column) and read it
    back with the same columns and types. By year, rows are dealt to tasks by year first, with large years split,
    so that the number of files follows the data and not tasks times years."""
    schema = df.schema
    out = df
    if by_year and "year" not in df.columns:
        out = df.withColumn("year", F.year("date"))
    if by_year:
        out.hint("rebalance", "year").write.mode(mode).partitionBy("year").parquet(path)
    else:
        out.write.mode(mode).parquet(path)
    back = df.sparkSession.read.schema(out.schema).parquet(path)  # an empty table by year has no file to tell its schema
    return back.select(*schema.names)


def clean_weather_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean table partitioned by year, rejected rows beside it in their own table."""
    folder = _folder(spark, out_dir, "weather")
    t = Layers(spark, data_dir)
    write_table(W.quarantine_weather(t.weather_grid_raw, t.grid_points), f"{folder}/weather_quarantine")
    return write_table(W.clean_weather(t.weather_grid_raw, t.grid_points), f"{folder}/clean_weather", by_year=True)


def quarantine_weather_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    t = Layers(spark, data_dir)
    return write_table(W.quarantine_weather(t.weather_grid_raw, t.grid_points),
                       _folder(spark, out_dir, "weather_quarantine"))


def overlay_weights_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cell/municipality weights, stored once and reused by every later daily run."""
    return write_table(M.overlay_weights_query(spark, data_dir), _folder(spark, out_dir, "overlay_weights"))


def committed(spark: SparkSession, path: str) -> bool:
    """True when a table was written completely at `path` (Spark's success marker is present)."""
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/_SUCCESS")
    return marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker)


def _note(spark: SparkSession, path: str, text: str) -> None:
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("overwrite").text(path)


def weighted_overlay_daily_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Area-weighted municipal daily values, partitioned by year.

    The weights depend only on the boundary layers: a run whose folder already holds completely written weights of the
    same layers reuses them, so later daily runs skip the polygon overlay. Changed layers give new weights.
    """
    folder = _folder(spark, out_dir, "weighted_overlay")
    weights_path = f"{folder}/overlay_weights"
    t = Layers(spark, data_dir)
    version, record = input_version(spark, t.grid_cells, t.municipalities), f"{weights_path}_inputs"
    if committed(spark, weights_path) and committed(spark, record) and spark.read.text(record).first()[0] == version:
        weights = spark.read.parquet(weights_path)
    else:
        _note(spark, record, "unfinished")  # so a stop during the write leaves nothing that looks complete
        weights = overlay_weights_job(spark, data_dir, folder)
        _note(spark, record, version)
    daily = A.weighted_overlay_daily(W.clean_weather(t.weather_grid_raw, t.grid_points), weights, A.municipal_day_tasks(t.weather_grid_raw))
    return write_table(daily, f"{folder}/municipal_daily", by_year=True)


def municipality_centroids_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return write_table(M.municipality_centroids_query(spark, data_dir),
                       _folder(spark, out_dir, "municipality_centroids"))


def _assignments(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    t = Layers(spark, data_dir)
    centroids = municipality_centroids_job(spark, data_dir, folder)
    return write_table(A.assign_cell(centroids, filter_grid(t.grid_cells)), f"{folder}/assignments")


def centroid_daily_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Municipal daily values at the population centroid cell, partitioned by year.

    The rows of cells with weather are written to their final place at once; the few municipalities whose cell has none are found from
    that table and added to it.
    """
    folder = _folder(spark, out_dir, "centroid_daily")
    t = Layers(spark, data_dir)
    assigned, path = _assignments(spark, data_dir, folder), f"{folder}/municipal_daily"
    matched = write_table(A.centroid_daily_matched(assigned, W.clean_weather(t.weather_grid_raw, t.grid_points)), path, by_year=True)
    return write_table(A.centroid_daily_unmatched(assigned, matched), path, by_year=True, mode="append")


def area_daily_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Health-area daily values, partitioned by year (the municipal table is written on the way)."""
    folder = _folder(spark, out_dir, "area_daily")
    t = Layers(spark, data_dir)
    muni = centroid_daily_job(spark, data_dir, folder)
    return write_table(A.area_daily(muni, t.commune_codes, t.commune_population), f"{folder}/area_daily",
                       by_year=True)


def dissolve_boundary_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return write_table(L.dissolve_boundary_query(spark, data_dir), _folder(spark, out_dir, "area_outlines"))


def heatwave_all_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The wide heatwave table, written in columnar form and as comma-separated text with a header."""
    folder = _folder(spark, out_dir, "heatwaves")
    t = Layers(spark, data_dir)
    series = H.with_year(area_daily_job(spark, data_dir, folder).where(
        F.col("pmsi23_code").isNotNull() & F.col("date").isNotNull()))
    table = write_table(HW.heatwave_all(series, t.sacs_thresholds, t.mf_thresholds), f"{folder}/heatwaves")
    table.write.mode("overwrite").option("header", True).csv(f"{folder}/heatwaves_csv")
    return table


def heatwave_days_by_year_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Yearly counts of heatwave area-days per definition, stored as a report table."""
    folder = _folder(spark, out_dir, "heatwave_report")
    table = heatwave_all_job(spark, data_dir, folder)
    return write_table(H.heatwave_days_by_year(table, HW.YEARLY_FLAGS), f"{folder}/heatwave_days_by_year")
