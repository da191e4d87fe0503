"""Dates on which an area's daily pickups moved to a lasting new level.

A year is cut into runs of days with a steady level each.  A run of ``L`` days
with ``n`` pickups scores ``n * ln(n / L)``, its likelihood as a Poisson rate
less what all splits share, minus a price per run that keeps noise from making
new ones.  Dynamic programming over the days finds the split with the greatest
sum, for many areas at once; a task holds one row per area, with a number per
day.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.functions.calendar import in_period, period_bounds
from tripscope.functions.location import has_location, location_cell
from tripscope.operators.aggregates import count_by
from tripscope.plans.common import POINT, latest_trips

cloudpickle.register_pickle_by_value(sys.modules[__name__])

AREAS_AT_ONCE = 256
CLOSE = 1e-6


def steady_runs(series: np.ndarray, price: float) -> list[list[tuple[int, int, int]]]:
    """``(first, last, sum)`` of the runs of each row of ``series``, in order.

    Of splits whose sums are within ``CLOSE``, the one whose last run starts
    earliest is taken, then the run before it, and so on.
    """
    areas, days = series.shape
    upto = np.concatenate([np.zeros((areas, 1)), np.cumsum(series, axis=1)], axis=1)
    best, start = np.zeros((areas, days + 1)), np.zeros((areas, days + 1), np.int64)
    for end in range(1, days + 1):
        n = upto[:, end, None] - upto[:, :end]
        level = np.maximum(n, 1) / (end - np.arange(end))
        sums = best[:, :end] + n * np.log(level) - price
        best[:, end] = sums.max(axis=1)
        start[:, end] = (sums >= best[:, end, None] - CLOSE).argmax(axis=1)
    out = []
    for row in range(areas):
        runs, end = [], days
        while end:
            first = int(start[row, end])
            runs.append((first, end - 1, int(upto[row, end] - upto[row, first])))
            end = first
        out.append(runs[::-1])
    return out


def level_shifts(trips: DataFrame, year: int, price: float = 10.0) -> DataFrame:
    """Runs of steady daily pickups for every area with trips in ``year``."""
    first, end = period_bounds(year)
    days = (end - first).days
    kept = trips.where(in_period("pickup_ts", year) & has_location())
    daily = count_by(kept, location_cell(digits=2).alias("area"), (F.dayofyear("pickup_ts") - 1).alias("day"))
    series = daily.groupBy("area").agg(F.collect_list("day").alias("day"), F.collect_list("n").alias("n"))

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, AREAS_AT_ONCE):
                batch = whole.slice(at, AREAS_AT_ONCE)
                counts = np.zeros((batch.num_rows, days))
                for row, (day, n) in enumerate(zip(batch["day"].to_pylist(), batch["n"].to_pylist())):
                    counts[row, day] = n
                found = [(a, *run) for a, held in zip(batch["area"].to_pylist(), steady_runs(counts, price)) for run in held]
                columns = [pa.array(c, t) for c, t in zip(zip(*found), (pa.string(), pa.int32(), pa.int32(), pa.int64()))]
                yield pa.record_batch(columns, names=["area", "first", "last", "n"])

    found = series.mapInArrow(runs, "area string, first int, last int, n bigint")
    return found.select(
        "area", F.date_add(F.lit(first.date()), F.col("first")).alias("first_date"),
        F.date_add(F.lit(first.date()), F.col("last")).alias("last_date"), "n",
        (F.col("n") / (F.col("last") - F.col("first") + 1)).alias("mean_per_day"),
    )


def pickup_level_shifts_year(spark: SparkSession, tables_dir: str, year: int = 2016) -> DataFrame:
    """The dates on which an area's daily pickups moved to a lasting new level."""
    return level_shifts(latest_trips(spark, tables_dir, *POINT), year)
