"""Plan shape and invariance: pushdown, partial aggregation, no Python on the
batch path, and results independent of partitioning and session zone."""

from __future__ import annotations

import inspect
import os

import pytest
from pyspark.sql import functions as F

from tripscope.functions import has_location, in_period
from tripscope.plans import  periods, saved_reports, trip_analyses, trip_rows
from tripscope.plans.common import latest_trips


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _physical(df) -> str:
    df.collect()
    return _plan(df)


def test_period_range_reaches_the_scan(spark, sf_dir):
    plan = _plan(trip_rows.trips_in_year(spark, sf_dir))
    assert "PushedFilters: [IsNotNull(pickup_ts), GreaterThanOrEqual(pickup_ts" in plan


def test_counts_are_partial_before_the_shuffle(spark, sf_dir):
    plan = _physical(trip_analyses.pickups_by_location_month(spark, sf_dir))
    assert "partial_count(1)" in plan
    assert "ReusedExchange" in plan  # the range shuffle behind the positions is shared
    assert "ReadSchema: struct<trip_id:bigint,pickup_ts:timestamp_ntz,pickup_lon:float,pickup_lat:float," in plan


def test_dedup_keeps_the_latest_per_task_before_the_shuffle(spark, sf_dir):
    plan = _plan(trip_analyses.mean_distance_year(spark, sf_dir))
    assert "partial_max(struct(received_at" in plan
    assert "ReadSchema: struct<trip_id:bigint,pickup_ts:timestamp_ntz,trip_distance:float,received_at:timestamp_ntz>" in plan


def test_results_do_not_depend_on_partitions_or_zone(spark, sf_dir):
    def run():
        return sorted(map(tuple, periods.pickups_by_location_by_month(spark, sf_dir).collect()))

    base = run()
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.session.timeZone")}
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
        assert run() == base
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        assert run() == base
        parts = sorted(map(tuple, trip_rows.trip_calendar_parts(spark, sf_dir).collect()))
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert sorted(map(tuple, trip_rows.trip_calendar_parts(spark, sf_dir).collect())) == parts
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_counts_sum_to_kept_trips_and_ranking_keeps_rows(spark, sf_dir):
    ranked = trip_analyses.pickups_by_location_month(spark, sf_dir)
    kept = latest_trips(spark, sf_dir).where(in_period("pickup_ts", 2016, 1) & has_location()).count()
    rows = ranked.collect()
    assert sum(r.n for r in rows) == kept
    assert sorted(r.position for r in rows) == list(range(1, len(rows) + 1))
    ordered = sorted(rows, key=lambda r: r.position)
    assert [(r.n, r.key) for r in ordered] == sorted((r.n, r.key) for r in rows)


def test_elapsed_minus_clock_is_whole_days(spark, sf_dir):
    d = trip_rows.trip_durations(spark, sf_dir).where(F.col("elapsed_seconds").isNotNull())
    assert d.where((F.col("elapsed_seconds") - F.col("clock_seconds")) % 86400 != 0).count() == 0


def test_year_rows_partition_the_table(spark, sf_dir):
    total = spark.read.parquet(f"{sf_dir}/trips.parquet").count()
    per_year = sum(trip_rows.trips_in_year(spark, sf_dir, year=y).count() for y in (2015, 2016, 2017))
    assert per_year == total


def test_rankings_share_one_range_shuffle_and_write_nothing_first(spark, sf_dir):
    for query in (trip_analyses.pickups_by_weekday_month_text_order, saved_reports.rank_saved_counts):
        plan = _physical(query(spark, sf_dir))
        assert "ReusedExchange" in plan and "FileScan parquet" in plan  # a checkpoint would hide the scan
