"""Heatwave definitions over area (or grid-cell) daily series.

Three families, all computed per series (key, year) in date order with one shared window specification:
* dual-threshold alert (SACS): three-day trailing means of min and max temperature both at or above the
  department's thresholds; a day is hot when a qualifying window covers it; breaks of 1-2 rows are filled;
* national-service episodes (MF): peak / start / interruption flags against department percentiles of the daily
  mean, an episode detector, a three-row minimum duration, and break filling unless a break day is below the
  interruption threshold;
* percentile definitions: department percentiles of the daily mean pooled over all years, minimum durations of
  two and three rows, and break filling.
Plus the heat index (Rothfusz regression, °F) and yearly counts.

Thresholds are small per-department lookups joined by broadcast behind a size check. Department percentiles
need one aggregation by department; it is joined back the same way.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermogrid.functions.values import col_of, dept_of, flag, pad_dept
from thermogrid.operators import episodes as E
from thermogrid.operators.joins import broadcast_derived, broadcast_if_small
from thermogrid.operators.quantiles import exact_quantiles

# Percentile levels of the percentile definitions, and the column suffix naming each one.
PERCENTILES = {"90p": 0.90, "95p": 0.95, "97_5p": 0.975, "99_5p": 0.995}
PCTL_COLUMNS = {"90p": "p90", "95p": "p95", "97_5p": "p97_5", "99_5p": "p99_5"}
MAX_GAP = 3  # breaks shorter than this many rows (1 or 2) are filled


def pctl_flag_names() -> list[str]:
    return [f"hw_{s}" for s in PERCENTILES]


def pctl_duration_names() -> list[str]:
    return [f"hw_{s}_{n}plus" for s in PERCENTILES for n in (2, 3)]


def pctl_fused_names() -> list[str]:
    return [f"{c}f" for c in pctl_duration_names()]


def heat_index(temp_c: str | Column, rh: str | Column) -> Column:
    """Rothfusz heat index (°F) when temp >= 27 °C and humidity >= 40 %; 0 when that is false; NULL if unknown."""
    t_c, r = col_of(temp_c), col_of(rh)
    t = t_c * 9.0 / 5.0 + 32.0
    hi = (
        -42.379 + 2.04901523 * t + 10.14333127 * r - 0.22475541 * t * r - 0.00683783 * t * t
        - 0.05481717 * r * r + 0.00122874 * t * t * r + 0.00085282 * t * r * r - 0.00000199 * t * t * r * r
    )
    cond = (t_c >= 27) & (r >= 40)
    return F.when(cond, hi).when(~cond, F.lit(0.0))


def with_dept_thresholds(df: DataFrame, code: str, thresholds: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Attach per-department thresholds matched on the first two characters of `code` (one-character
    department codes in the threshold table are padded with '0'); no match gives NULL thresholds."""
    thr = broadcast_if_small(thresholds.select(pad_dept("dpt").alias("_thr_dpt"), *columns))
    with_dpt = df.withColumn("dpt", dept_of(code))
    return with_dpt.join(thr, with_dpt.dpt == thr._thr_dpt, "left").drop("_thr_dpt")


def sacs_series(df: DataFrame, keys: Sequence[str], tmin: str = "temp_min", tmax: str = "temp_max") -> DataFrame:
    """temp_min02/temp_max02, sacs_day, hw_sacs_raw and hw_sacs on a frame already carrying ibm_min/ibm_max."""
    w = E.series_window(keys)
    out = df.withColumns({
        "temp_min02": E.rolling_mean_right(tmin, w),
        "temp_max02": E.rolling_mean_right(tmax, w),
    })
    out = out.withColumn(
        "sacs_day", flag((F.col("temp_min02") >= F.col("ibm_min")) & (F.col("temp_max02") >= F.col("ibm_max")))
    )
    out = out.withColumn("hw_sacs_raw", E.any_of_next("sacs_day", w, 3))
    return E.fuse_gaps(out, "hw_sacs_raw", "hw_sacs", keys, max_gap=MAX_GAP)


def mf_flags(df: DataFrame) -> DataFrame:
    """spic / sdeb / sint from temp_mean against p99_5_tmean / p97_5_tmean / p95_tmean (strict comparisons)."""
    return df.withColumns({
        "spic": flag(F.col("temp_mean") > F.col("p99_5_tmean")),
        "sdeb": flag(F.col("temp_mean") > F.col("p97_5_tmean")),
        "sint": flag(F.col("temp_mean") < F.col("p95_tmean")),
    })


def mf_series(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """mf_day, hw_mf (three-row minimum) and hw_mff (breaks filled unless interrupted) from the MF flags."""
    w = E.series_window(keys)
    out = E.mf_episode_days(df, keys)
    out = out.withColumn("hw_mf", E.min_duration("mf_day", w, 3))
    return E.fuse_gaps(out, "hw_mf", "hw_mff", keys, max_gap=MAX_GAP, blocker="sint")


def dept_percentiles(series: DataFrame, code: str = "pmsi23_code", value: str = "temp_mean",
                     approx: bool = False, accuracy: int = 10000) -> DataFrame:
    """Percentiles of `value` per department (first two characters of the code), pooled over all rows.

    Exact form: linear interpolation between order statistics at position (n-1)p; no task holds a department. Approximate
    form: a quantile sketch with relative rank error 1/accuracy, in a single aggregation.
    """
    rows = series.select(dept_of(code).alias("dpt"), value)
    if not approx:
        return exact_quantiles(rows, ["dpt"], value, {PCTL_COLUMNS[s]: p for s, p in PERCENTILES.items()})
    res = rows.groupBy("dpt").agg(F.percentile_approx(value, list(PERCENTILES.values()), accuracy).alias("_p"))
    return res.select("dpt", *[F.get("_p", i).alias(name) for i, name in enumerate(PCTL_COLUMNS.values())])


def pctl_series(df: DataFrame, keys: Sequence[str], pctl: DataFrame, code: str = "pmsi23_code") -> DataFrame:
    """Percentile day flags, two- and three-row minimum durations, and their fused forms."""
    thr = broadcast_derived(pctl.withColumnRenamed("dpt", "_p_dpt"))
    out = df.withColumn("_dpt", dept_of(code))
    out = out.join(thr, out._dpt == thr._p_dpt, "left").drop("_dpt", "_p_dpt")
    out = out.withColumns({
        f"hw_{s}": flag(F.col("temp_mean") > F.col(PCTL_COLUMNS[s])) for s in PERCENTILES
    })
    w = E.series_window(keys)
    out = out.withColumns({
        f"hw_{s}_{n}plus": E.min_duration(f"hw_{s}", w, n) for s in PERCENTILES for n in (2, 3)
    })
    for c in pctl_duration_names():
        out = E.fuse_gaps(out, c, f"{c}f", keys, max_gap=MAX_GAP)
    return out


def with_year(df: DataFrame) -> DataFrame:
    return df.withColumn("year", F.year("date"))


def heatwave_days_by_year(table: DataFrame, flags: Sequence[str]) -> DataFrame:
    """Sum of each flag's non-NULL values per year (0 when none)."""
    return table.groupBy(F.year("date").alias("year")).agg(*[
        F.coalesce(F.sum(F.col(c)), F.lit(0)).cast("long").alias(c) for c in flags
    ])


def episodes_of(table: DataFrame, flag_col: str, keys: Sequence[str], value: str = "temp_mean") -> DataFrame:
    """One row per maximal run of flag = 1 rows in a series: first and last date, length, peak value."""
    runs = E.runs_of_ones(table, flag_col, keys).where(F.col("run_id").isNotNull())
    return runs.groupBy(*keys, "run_id").agg(
        F.min("date").alias("start_date"), F.max("date").alias("end_date"),
        F.count(F.lit(1)).alias("n_days"), F.max(value).alias("peak_temp_mean"),
    ).drop("run_id")


def episodes_by_definition(table: DataFrame, flags: Sequence[str], keys: Sequence[str],
                           value: str = "temp_mean") -> DataFrame:
    """Episodes (maximal runs of flag = 1 rows) of every flag column, one row per (definition, series, run).

    The flags are unpivoted into (definition, flag) rows first, so all definitions share one window pass
    partitioned by (definition, *keys): one shuffle however many definitions there are.
    """
    long = table.unpivot([*keys, "date", value], list(flags), "definition", "_flag")
    return episodes_of(long, "_flag", ["definition", *keys], value)
