"""Streaming jobs on small landed files: latest-delivery counts and the
restartable raw-file ingest."""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest

from tripscope.plans.raw_files import typed_trip_rows
from tripscope.streaming import latest_delivery_deltas, read_running_result


def test_records_of_other_trips_stay_where_they_are(spark, scratch_dir):
    """Made-up deliveries: of two known trips one arrives again, once older and once newer; only its record is looked up."""
    from pyspark.sql import functions as F

    def changes(batch_id, rows):
        batch = spark.createDataFrame([(i, dt.datetime(2016, 1, day), key) for i, day, key in rows], "trip_id long, received_at timestamp_ntz, key string")
        deltas = latest_delivery_deltas(batch, batch_id, {"key": F.col("key")}, scratch_dir)
        return sorted(tuple(r) for r in deltas.collect())

    assert changes(0, [(1, 5, "a"), (2, 5, "b")]) == [(1, 1, "a"), (2, 1, "b")]
    assert changes(1, [(1, 4, "old"), (3, 4, "c")]) == [(3, 1, "c")]
    for _ in range(2):  # a batch that runs again gives the same
        assert changes(2, [(1, 6, "d"), (1, 5, "a")]) == [(1, -1, "a"), (1, 1, "d")]
    known = spark.read.parquet(f"{scratch_dir}/replaced/batch_id=2/records")
    assert [r.trip_id for r in known.collect()] == [1]


def test_a_batch_that_empties_every_group_leaves_no_rows(spark, scratch_dir):
    """Signed changes made up for the test: a group is counted, taken back, and another one counted."""
    from pyspark.sql import functions as F

    from tripscope.streaming.running import _merge_batch, read_running_result

    path = scratch_dir + "/result"
    seen = []
    for batch, changes in enumerate([[], [("a", 1)], [("a", -1)], [("b", 1)]]):
        rows = spark.createDataFrame(changes, "key string, sign long")
        _merge_batch(spark, rows, batch, path, ["key"], {"n": F.col("sign")}, "n")
        seen.append([tuple(r) for r in read_running_result(spark, path).collect()])
    assert seen == [[], [("a", 1)], [], [("b", 1)]]
