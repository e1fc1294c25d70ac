"""The command line runs a job and leaves its table where later runs read it."""

from __future__ import annotations

from thermogrid.__main__ import main


def test_overlay_weights_job_from_the_command_line(spark, small_dir, scratch, capsys):
    assert main(["overlay-weights", "--data", small_dir, "--out", scratch], spark=spark) == 0
    printed = capsys.readouterr().out
    stored = spark.read.parquet(f"{scratch}/overlay_weights")
    assert f"overlay-weights: {stored.count()} rows" in printed
    assert stored.columns == ["maille", "insee_com", "location_num", "weight_fraction"]
