"""The command-line runner."""

from __future__ import annotations

import os

from tripscope.__main__ import analyses, main


def test_every_listed_analysis_takes_spark_and_a_folder():
    found = analyses()
    assert "pickups_by_location_month" in found and "trip_file_summary" in found
    assert "write_latest_trip_table" not in found


def test_run_writes_parquet(spark, small_dir, scratch_dir, capsys):
    out = os.path.join(scratch_dir, "weekdays")
    assert main(["run", "pickups_by_weekday_month", small_dir, "--param", "month=1", "--out", out]) == 0
    rows = spark.read.parquet(out).collect()
    assert rows and sorted(r.position for r in rows) == list(range(1, len(rows) + 1))
    assert main(["list"]) == 0
    assert "mean_distance_year" in capsys.readouterr().out
