"""Readers for the input layers, each with a declared schema (never inferred: codes such as '01001' stay text)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

GEOMETRY = T.ArrayType(T.ArrayType(T.ArrayType(T.StructType([
    T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType()),
]))))

# Columns of the raw daily grid delivery, in delivery order: grid point (hectometres), date yyyymmdd, then the
# daily variables (mean/min/max temperature, wind, rain, humidity, snow, evapotranspiration, radiation).
RAW_WEATHER_COLUMNS = [
    "LAMBX", "LAMBY", "DATE", "T_Q", "TINF_H_Q", "TSUP_H_Q", "FF_Q", "PRELIQ_Q", "HU_Q", "PRENEI_Q", "ETP_Q", "SSI_Q",
]
RAW_WEATHER_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in RAW_WEATHER_COLUMNS])

BOUNDARIES = T.StructType([
    T.StructField("insee_com", T.StringType()), T.StructField("nom", T.StringType()), T.StructField("geom", GEOMETRY),
])

SCHEMAS = {
    "weather_grid_raw": RAW_WEATHER_SCHEMA,
    "grid_points": T.StructType([
        T.StructField("num_maille", T.LongType()), T.StructField("lambx", T.DoubleType()),
        T.StructField("lamby", T.DoubleType()), T.StructField("lat_dg", T.DoubleType()),
        T.StructField("lon_dg", T.DoubleType()), T.StructField("num_dep", T.StringType()),
    ]),
    "grid_points_ext": T.StructType([
        T.StructField(c, T.StringType()) for c in ("lambx_hm", "lamby_hm", "lat_dg", "lon_dg")
    ]),
    "grid_cells": T.StructType([
        T.StructField("maille", T.LongType()), T.StructField("pays", T.IntegerType()),
        T.StructField("code_dept", T.StringType()), T.StructField("code_reg", T.StringType()),
        T.StructField("nature", T.StringType()), T.StructField("geom", GEOMETRY),
    ]),
    "municipalities": BOUNDARIES,
    "municipalities_revised": BOUNDARIES,
    "area_series": T.StructType([
        T.StructField("pmsi23_code", T.StringType()), T.StructField("date", T.DateType()),
        *[T.StructField(c, T.DoubleType()) for c in ("temp_mean", "temp_max", "temp_min", "wind", "hum")],
        T.StructField("ptot", T.LongType()),
    ]),
    "pop_squares": T.StructType([
        T.StructField("id_inspire", T.StringType()), T.StructField("ind_c", T.DoubleType()),
        T.StructField("geom", GEOMETRY),
    ]),
    "commune_codes": T.StructType([
        T.StructField(c, T.StringType()) for c in (
            "com_code_actuel", "com23_code", "com23_lib", "dpt23_code", "dpt23_lib", "reg23_code", "reg23_lib",
            "pmsi23_code", "pmsi23_lib",
        )
    ]),
    "commune_population": T.StructType([T.StructField("com", T.StringType()), T.StructField("ptot", T.LongType())]),
    "sacs_thresholds": T.StructType([
        T.StructField("dpt", T.StringType()), T.StructField("ibm_min", T.DoubleType()),
        T.StructField("ibm_max", T.DoubleType()),
    ]),
    "mf_thresholds": T.StructType([
        T.StructField("dpt", T.StringType()), T.StructField("p99_5_tmean", T.DoubleType()),
        T.StructField("p97_5_tmean", T.DoubleType()), T.StructField("p95_tmean", T.DoubleType()),
    ]),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input layer stored as `<data_dir>/<name>.parquet`, read with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


class Layers:
    """Lazy accessor for the layers of one data folder: `Layers(spark, folder).grid_points`."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)


def exists(spark: SparkSession, path: str) -> bool:
    """True when a file or folder is stored at `path`, in any store that Spark reads."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def read_year(spark: SparkSession, path: str, year: int, schema: T.StructType) -> DataFrame:
    """One year of a table of this schema that was written partitioned by `year`.

    Only that year's folder is listed and read, so changed or damaged files of other years do no harm. A year that the table
    lacks gives no rows.
    """
    folder = f"{path.rstrip('/')}/year={int(year)}"
    if not exists(spark, folder):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(folder)
