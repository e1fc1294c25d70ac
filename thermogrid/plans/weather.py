"""Cleaning of the raw daily grid delivery and its data-quality reports.

The raw delivery arrives as text: every column is read as STRING and coerced here with non-throwing parsers.
A raw row enters the clean table when its date is a real yyyymmdd date and its grid point (hectometre
coordinates) is a known grid point. The clean table keeps the extended summer (May to September), one row per
distinct content: exact repeats of a delivery collapse, revised values for the same point and day stay.

Scale: the grid-point lookup is small (one row per grid point) and joined by broadcast behind a size check.
Deduplication is a hash aggregate, partially applied in each input partition before the shuffle, so a grid point
whose rows are delivered again and again (a large share of the file) is reduced before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermogrid.functions.values import parse_decimal_comma, parse_number, parse_yyyymmdd
from thermogrid.operators.filling import fill_from_neighbours
from thermogrid.operators.joins import broadcast_if_small
from thermogrid.operators.quantiles import quantiles_of_counts
from thermogrid.session import materialize
from thermogrid.sources.tables import Layers

VALUE_COLUMNS = {"t_q": "T_Q", "tinf_h_q": "TINF_H_Q", "tsup_h_q": "TSUP_H_Q", "ff_q": "FF_Q", "hu_q": "HU_Q"}
SUMMER_MONTHS = (5, 9)
CLEAN_COLUMNS = [
    "num_maille", "lambx", "lamby", "lat_dg", "lon_dg", "date", "year", "month", "day",
    "t_q", "tinf_h_q", "tsup_h_q", "ff_q", "hu_q",
]


def parse_raw_weather(raw: DataFrame) -> DataFrame:
    """Typed view of raw rows: parsed date and coordinates, and parsed values."""
    return raw.select(
        parse_yyyymmdd("DATE").alias("_date"),
        parse_number("LAMBX").alias("_lambx"),
        parse_number("LAMBY").alias("_lamby"),
        *[parse_number(src).alias(dst) for dst, src in VALUE_COLUMNS.items()],
    )


def _point_lookup(grid_points: DataFrame) -> DataFrame:
    points = grid_points.select("num_maille", "lambx", "lamby", "lat_dg", "lon_dg")
    return broadcast_if_small(points)


def attach_grid_points(parsed: DataFrame, grid_points: DataFrame, how: str = "inner") -> DataFrame:
    """Attach the grid point whose (lambx, lamby) equals the parsed raw coordinates."""
    pts = _point_lookup(grid_points)
    cond = (F.col("_lambx") == pts.lambx) & (F.col("_lamby") == pts.lamby)
    return parsed.join(pts, cond, how)


def parsed_rows(raw: DataFrame, months: tuple[int, int] | None = SUMMER_MONTHS) -> DataFrame:
    """Parsed raw rows (_date, _lambx, _lamby and the values) with a valid date, in the given months."""
    if months is not None:
        # a cheap text test first: a valid yyyymmdd date in these months has these month digits, so the full date
        # and value parsing runs only on rows that can pass
        digits = [f"{m:02d}" for m in range(months[0], months[1] + 1)]
        raw = raw.where(F.substring("DATE", 5, 2).isin(digits))
    parsed = parse_raw_weather(raw).where(F.col("_date").isNotNull())
    if months is not None:
        m = F.month("_date")
        parsed = parsed.where((m >= months[0]) & (m <= months[1]))
    return parsed


def with_grid_points(parsed: DataFrame, grid_points: DataFrame) -> DataFrame:
    """Clean columns of parsed rows: the matching grid point's attributes and the date's parts."""
    joined = attach_grid_points(parsed, grid_points)
    return joined.select(
        "num_maille", "lambx", "lamby", "lat_dg", "lon_dg",
        F.col("_date").alias("date"),
        F.year("_date").alias("year"), F.month("_date").alias("month"), F.dayofmonth("_date").alias("day"),
        *VALUE_COLUMNS.keys(),
    )


def clean_rows(raw: DataFrame, grid_points: DataFrame, months: tuple[int, int] | None = SUMMER_MONTHS) -> DataFrame:
    """Valid, known-point raw rows with typed columns, before repeats are removed."""
    return with_grid_points(parsed_rows(raw, months), grid_points)


def clean_weather(raw: DataFrame, grid_points: DataFrame) -> DataFrame:
    """Extended-summer typed rows attached to grid cells; one row per distinct content.

    Repeats are removed on the parsed coordinates, date and values (8 columns) before the grid point's attributes
    and the date's parts are attached: those follow from the point and the date, and grid points are distinct
    rows, so the result is the same as removing repeats of the full rows, with a narrower shuffle.
    """
    return with_grid_points(parsed_rows(raw).distinct(), grid_points)


def quarantine_weather(raw: DataFrame, grid_points: DataFrame) -> DataFrame:
    """Every raw row (repeats included) that cannot enter the clean table, with the first failing reason.

    'bad_date': DATE NULL or not a real yyyymmdd date; 'unknown_point': coordinates that match no grid point.
    Rows with a valid date outside the summer months are not rejects, whatever their point.
    """
    parsed = raw.select(
        "LAMBX", "LAMBY", "DATE", "T_Q",
        parse_yyyymmdd("DATE").alias("_date"),
        parse_number("LAMBX").alias("_lambx"), parse_number("LAMBY").alias("_lamby"),
    )
    pts = broadcast_if_small(
        grid_points.select(F.col("lambx").alias("_px"), F.col("lamby").alias("_py")).distinct()
    )
    known = parsed.join(pts, (F.col("_lambx") == F.col("_px")) & (F.col("_lamby") == F.col("_py")), "left")
    summer = (F.month("_date") >= SUMMER_MONTHS[0]) & (F.month("_date") <= SUMMER_MONTHS[1])
    reason = (
        F.when(F.col("_date").isNull(), F.lit("bad_date"))
        .when(summer & F.col("_px").isNull(), F.lit("unknown_point"))
    )
    return known.select("LAMBX", "LAMBY", "DATE", "T_Q", reason.alias("reason")).where(F.col("reason").isNotNull())


def weather_conflicting_keys(raw: DataFrame, grid_points: DataFrame) -> DataFrame:
    """Grid-point days delivered more than once, with how many distinct versions their values take."""
    rows = clean_rows(raw, grid_points, months=None)
    # A set of the distinct versions per point and day: one shuffle (a distinct count would shuffle twice), and
    # its size is bounded by the revisions of one day, not by how often a day was delivered, since repeats merge
    # map-side. Adding 0.0 turns -0.0 into 0.0 so that set membership follows numeric equality.
    version = F.struct(*[(F.col(c) + F.lit(0.0)).alias(c) for c in VALUE_COLUMNS])
    return (
        rows.groupBy("num_maille", "date")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.size(F.collect_set(version)).cast("long").alias("n_versions"),
            F.min("t_q").alias("t_q_min"),
            F.max("t_q").alias("t_q_max"),
        )
        .where(F.col("n_rows") > 1)
    )


def weather_summary_stats(clean: DataFrame) -> DataFrame:
    """Count, missing values, extremes, quartiles (linear interpolation) and mean per cleaned variable."""
    stacked = clean.select(
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("variable"), F.col(c).cast("double").alias("value")) for c in VALUE_COLUMNS
        ])).alias("v")
    ).select("v.variable", "v.value")
    counted = materialize(stacked.groupBy("variable", "value").agg(F.count(F.lit(1)).alias("n")))
    quartiles = quantiles_of_counts(counted, ["variable"], "value", "n", {"q1": 0.25, "median": 0.5, "q3": 0.75})
    value, n = F.col("value"), F.col("n")
    known = F.sum(F.when(value.isNotNull(), n))
    summary = counted.groupBy("variable").agg(
        F.sum(n).alias("n_rows"), F.coalesce(F.sum(F.when(value.isNull(), n)), F.lit(0)).alias("n_null"),
        F.min(value).alias("min"), F.try_divide(F.sum(value * n), known).alias("mean"), F.max(value).alias("max"))
    return summary.join(quartiles, "variable", "left").select("variable", "n_rows", "n_null", "min", "q1", "median", "mean", "q3", "max")


def reconcile_grid_coords(grid_points: DataFrame, grid_points_ext: DataFrame) -> DataFrame:
    """Mark grid points whose four coordinates appear in the text coordinate list (decimal comma parsed)."""
    ext = grid_points_ext.select(
        parse_decimal_comma("lambx_hm").alias("e_lambx"), parse_decimal_comma("lamby_hm").alias("e_lamby"),
        parse_decimal_comma("lat_dg").alias("e_lat"), parse_decimal_comma("lon_dg").alias("e_lon"),
    )
    # both sides of the check are pre-aggregated: text rows counted per (lambx, lamby), and distinct 4-tuples
    counts = ext.groupBy("e_lambx", "e_lamby").agg(F.count(F.lit(1)).alias("n_ext"))
    exact = ext.where(F.col("e_lat").isNotNull() & F.col("e_lon").isNotNull()).distinct() \
        .withColumn("_hit", F.lit(True))
    gp = grid_points.select("num_maille", "lambx", "lamby", "lat_dg", "lon_dg")
    with_counts = gp.join(counts, (gp.lambx == counts.e_lambx) & (gp.lamby == counts.e_lamby), "left") \
        .drop("e_lambx", "e_lamby")
    hit = (
        (with_counts.lambx == exact.e_lambx) & (with_counts.lamby == exact.e_lamby)
        & (with_counts.lat_dg == exact.e_lat) & (with_counts.lon_dg == exact.e_lon)
    )
    joined = with_counts.join(exact, hit, "left")
    return joined.select(
        "num_maille", "lambx", "lamby", "lat_dg", "lon_dg",
        F.coalesce("_hit", F.lit(False)).alias("matched"), F.coalesce("n_ext", F.lit(0)).cast("long").alias("n_ext"),
    )


# ---------------------------------------------------------------------------------------------------------------
# Jobs over a data folder


def clean_weather_query(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Layers(spark, data_dir)
    return clean_weather(t.weather_grid_raw, t.grid_points)


def fill_missing_weather_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean weather with a row for every grid point and date, unknown values filled from neighbouring points."""
    return fill_from_neighbours(clean_weather_query(spark, data_dir), list(VALUE_COLUMNS))


def quarantine_weather_query(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Layers(spark, data_dir)
    return quarantine_weather(t.weather_grid_raw, t.grid_points)


def weather_conflicting_keys_query(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Layers(spark, data_dir)
    return weather_conflicting_keys(t.weather_grid_raw, t.grid_points)


def weather_summary_stats_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather_summary_stats(clean_weather_query(spark, data_dir))


def reconcile_grid_coords_query(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Layers(spark, data_dir)
    return reconcile_grid_coords(t.grid_points, t.grid_points_ext)


def stream_clean_weather_query(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Clean the raw delivery with the streaming job until caught up; returns the output table.

    The stream watches `data_dir` for raw delivery files (`weather_grid_raw*.parquet`, a file or a folder of
    parts). Without `out_dir`, the table and the stream checkpoint go to a fresh folder below the shared folder.
    """
    from thermogrid.session import new_run_folder
    from thermogrid.streaming.weather import clean_weather_until_caught_up

    folder = out_dir or new_run_folder(spark, "stream_clean_weather")
    return clean_weather_until_caught_up(
        spark, data_dir, Layers(spark, data_dir).grid_points, f"{folder}/clean_weather",
        f"{folder}/_stream_checkpoint", max_files_per_trigger=max_files_per_trigger,
        reader_options={"pathGlobFilter": "weather_grid_raw*.parquet"},
    )
