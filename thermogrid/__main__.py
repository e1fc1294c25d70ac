"""Command line: run one production job over a folder of input layers.

    spark-submit --py-files thermogrid.zip thermogrid/__main__.py heatwaves --data /shared/layers --out /shared/out
    python -m thermogrid area-daily-by-year --data /shared/layers --out /shared/out/area_by_year

The session comes from the launcher (master, executors, `spark.checkpoint.dir` on shared storage); each job
writes below `--out` and prints the number of rows of its main table.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from thermogrid.plans import jobs
from thermogrid.plans.resumable import build_area_daily_by_year, read_area_daily_build
from thermogrid.session import build_session


def _by_year(spark: SparkSession, data_dir: str, out_dir: str):
    build_area_daily_by_year(spark, data_dir, out_dir)
    return read_area_daily_build(spark, out_dir)


def _stream(spark: SparkSession, data_dir: str, out_dir: str):
    from thermogrid.plans.weather import stream_clean_weather_query

    return stream_clean_weather_query(spark, data_dir, out_dir)


JOBS: dict[str, Callable] = {
    "clean-weather": jobs.clean_weather_job,
    "stream-weather": _stream,
    "overlay-weights": jobs.overlay_weights_job,
    "overlay-daily": jobs.weighted_overlay_daily_job,
    "centroids": jobs.municipality_centroids_job,
    "centroid-daily": jobs.centroid_daily_job,
    "area-daily": jobs.area_daily_job,
    "area-daily-by-year": _by_year,
    "area-outlines": jobs.dissolve_boundary_job,
    "heatwaves": jobs.heatwave_all_job,
    "heatwave-report": jobs.heatwave_days_by_year_job,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    parser = argparse.ArgumentParser(prog="thermogrid", description="Run a thermogrid job.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--data", required=True, help="folder holding the input layers as <name>.parquet")
    parser.add_argument("--out", required=True, help="folder receiving the job's tables")
    args = parser.parse_args(argv)
    session = spark or build_session(f"thermogrid-{args.job}")
    table = JOBS[args.job](session, args.data, args.out)
    print(f"{args.job}: {table.count()} rows written below {args.out}")
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
