"""Production jobs: stored weights are reused by later daily runs."""

from __future__ import annotations

import os

from conftest import assert_same_rows
from thermogrid.plans import jobs, resumable
from thermogrid.session import on_one_machine


def _mtimes(folder: str) -> dict[str, float]:
    return {f: os.path.getmtime(os.path.join(folder, f)) for f in os.listdir(folder)}


def test_daily_run_reuses_committed_weights(spark, small_dir, scratch):
    first = jobs.weighted_overlay_daily_job(spark, small_dir, scratch)
    expected = first.collect()
    weights_files = _mtimes(f"{scratch}/weighted_overlay/overlay_weights")
    again = jobs.weighted_overlay_daily_job(spark, small_dir, scratch)
    assert _mtimes(f"{scratch}/weighted_overlay/overlay_weights") == weights_files
    assert_same_rows(again, expected)


def test_half_written_weights_are_rebuilt(spark, small_dir, scratch):
    jobs.weighted_overlay_daily_job(spark, small_dir, scratch)
    os.remove(f"{scratch}/weighted_overlay/overlay_weights/_SUCCESS")  # as a run stopped during the write would leave it
    assert not jobs.committed(spark, f"{scratch}/weighted_overlay/overlay_weights")
    jobs.weighted_overlay_daily_job(spark, small_dir, scratch)
    assert jobs.committed(spark, f"{scratch}/weighted_overlay/overlay_weights")


def _copy_with(spark, small_dir, scratch, table: str, rows) -> str:
    """The small input folder with one table replaced."""
    folder = f"{scratch}/changed"
    os.mkdir(folder)
    for name in os.listdir(small_dir):
        if name != f"{table}.parquet":
            os.symlink(os.path.join(small_dir, name), os.path.join(folder, name))
    rows.write.parquet(f"{folder}/{table}.parquet")
    return folder


def test_changed_boundaries_give_new_weights(spark, small_dir, scratch):
    jobs.weighted_overlay_daily_job(spark, small_dir, scratch)
    some = spark.read.parquet(f"{small_dir}/municipalities.parquet").limit(2)
    changed = _copy_with(spark, small_dir, scratch, "municipalities", some)
    fresh = jobs.weighted_overlay_daily_job(spark, changed, f"{scratch}/fresh").collect()
    assert_same_rows(jobs.weighted_overlay_daily_job(spark, changed, scratch), fresh)


def test_delivery_without_summer_rows(spark, small_dir, scratch):
    raw = spark.read.parquet(f"{small_dir}/weather_grid_raw.parquet")
    winter = _copy_with(spark, small_dir, scratch, "weather_grid_raw", raw.where("DATE like '____01__'"))
    clean = jobs.clean_weather_job(spark, winter)
    assert clean.count() == 0 and clean.schema == jobs.clean_weather_job(spark, small_dir).schema
    daily = jobs.area_daily_job(spark, winter)
    built = resumable.resumable_area_build_query(spark, winter, f"{scratch}/by_year")
    assert_same_rows(built, daily.collect(), columns=daily.columns)
    summer = resumable.resumable_area_build_query(spark, small_dir, f"{scratch}/by_year")
    assert summer.count() == jobs.area_daily_job(spark, small_dir).count() > built.count()


def test_only_one_machine_gets_a_temporary_folder():
    assert [on_one_machine(m) for m in ("local", "local[4]", "local-cluster[2,1,1024]", "yarn", "spark://host:7077")] == [True, True, False, False, False]
