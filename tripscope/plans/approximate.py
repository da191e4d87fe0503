"""Approximate summaries and sampling.

These answer within a stated error and cost one pass with small per-task
state: HyperLogLog++ sketches for distinct cells, Greenwald-Khanna summaries
for quantiles, and a Bernoulli sample decided by a hash of the trip id.
Distinct cells of any span of days come from sketches stored per day.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.functions.calendar import elapsed_seconds, in_period, month_label, weekday_name
from tripscope.functions.location import has_location, location_cell
from tripscope.operators.dedup import latest_deliveries
from tripscope.operators.lineage import checkpoint_dir
from tripscope.plans.common import DISTANCE, POINT, TIMES, latest_trips, trips

# Relative standard deviation asked of the distinct-count sketch (1%); five
# standard deviations stay inside a 5% error.
DISTINCT_RSD = 0.01

# Size of a stored day's sketch: 2^14 registers, a standard error of 0.8%.
SKETCH_BITS = 14

# Quantile summary accuracy: rank error at most 1 / accuracy of the count.
QUANTILE_ACCURACY = 10_000


def approx_distinct_cells_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct pickup cells per month, from every delivered row."""
    rows = trips(spark, tables_dir).where(has_location())
    return rows.groupBy(month_label("pickup_ts").alias("month")).agg(
        F.approx_count_distinct(location_cell(), rsd=DISTINCT_RSD).cast("double").alias("approx_cells")
    )


def write_daily_cell_sketches(deliveries: DataFrame, path: str) -> None:
    """Store one sketch of the pickup cells of every pickup date at ``path``."""
    days = deliveries.where(has_location()).groupBy(F.to_date("pickup_ts").alias("pickup_date"))
    days.agg(F.hll_sketch_agg(location_cell(), F.lit(SKETCH_BITS)).alias("cells")).write.parquet(path)


def distinct_cells_in_trailing_days(sketches: DataFrame, days: int = 28) -> DataFrame:
    """Estimated distinct cells of the ``days`` days that end on each stored date, from the stored sketches alone.

    A date's sketch is handed to the dates whose span holds it, at most
    ``days`` small rows for each date.
    """
    later = F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
    spans = sketches.select("pickup_date", "cells", later.alias("_later"))
    spans = spans.select(F.date_add("pickup_date", F.col("_later")).alias("pickup_date"), "cells")
    spans = spans.join(sketches.select("pickup_date"), "pickup_date", "left_semi")
    estimate = F.hll_sketch_estimate(F.hll_union_agg("cells"))
    return spans.groupBy("pickup_date").agg(estimate.cast("double").alias("approx_cells"))


def approx_cells_trailing_28_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct pickup cells of the 28 days up to each date.

    The daily sketches stay under the checkpoint folder.
    """
    path = f"{checkpoint_dir(spark).rstrip('/')}/daily-cells-{uuid.uuid4().hex}"
    write_daily_cell_sketches(trips(spark, tables_dir), path)
    return distinct_cells_in_trailing_days(spark.read.parquet(path))


def approx_distance_quantiles_year(
    spark: SparkSession, tables_dir: str, year: int = 2016, qs: Sequence[float] = (0.25, 0.5, 0.75, 0.95, 0.99)
) -> DataFrame:
    """Approximate quantiles of the year's distances; each is a stored value."""
    rows = latest_trips(spark, tables_dir, *DISTANCE).where(
        in_period("pickup_ts", year) & F.col("trip_distance").isNotNull()
    )
    values = rows.agg(
        F.percentile_approx("trip_distance", list(qs), QUANTILE_ACCURACY).alias("_values")
    )
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("_values").alias("value"))
    return values.select(F.explode(pairs).alias("_p")).select(
        F.col("_p.q").alias("q"), F.col("_p.value").cast("float").alias("value")
    )


def approx_median_duration_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median elapsed duration per pickup month."""
    rows = latest_trips(spark, tables_dir, *TIMES).where(F.col("dropoff_ts").isNotNull())
    return rows.groupBy(month_label("pickup_ts").alias("month")).agg(
        F.percentile_approx(elapsed_seconds("pickup_ts", "dropoff_ts"), 0.5, QUANTILE_ACCURACY)
        .cast("long").alias("median_seconds")
    )


def approx_top_locations_year(
    spark: SparkSession, tables_dir: str, year: int = 2016, min_share: float = 0.01
) -> DataFrame:
    """Cells holding at least ``min_share`` of the year's located pickups.

    Counts are exact here: the per-cell count is a partial aggregate, so the
    shuffle carries at most one row per cell and task, and the cut against the
    total is a scalar subquery -- cheaper than a sketch pass followed by a
    verification pass, and within any stated error.
    """
    rows = latest_trips(spark, tables_dir, *POINT).where(in_period("pickup_ts", year) & has_location())
    counts = rows.groupBy(location_cell().alias("key")).agg(F.count(F.lit(1)).alias("approx_n"))
    total = counts.agg(F.sum("approx_n")).scalar()
    return counts.where(F.col("approx_n") >= total * F.lit(min_share))


def in_sample(trip_id, fraction: float, seed: int = 17):
    """Bernoulli sample of trip ids: a uniform number in [0, 1) from a hash of
    the id, so every delivery of a trip gets the same decision and a rerun
    (or a retried task) draws the same sample."""
    unit = (F.xxhash64(trip_id, F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1))).cast("double") / float(1 << 53)
    return unit < F.lit(fraction)


def sampled_weekday_counts_month(
    spark: SparkSession, tables_dir: str, year: int = 2016, month: int = 1, fraction: float = 0.1, seed: int = 17
) -> DataFrame:
    """Estimated pickups per weekday from a sample of ``fraction`` of the trips.

    The sample is drawn by trip id before repeated deliveries are collapsed,
    which is the same sample either way but shuffles only the sampled rows.
    """
    delivered = trips(spark, tables_dir).select("trip_id", "received_at", "pickup_ts")
    sampled = delivered.where(in_sample(F.col("trip_id"), fraction, seed))
    rows = latest_deliveries(sampled).where(in_period("pickup_ts", year, month))
    return rows.groupBy(weekday_name("pickup_ts").alias("key")).agg(
        F.count(F.lit(1)).alias("sampled")
    ).withColumn("est_n", F.col("sampled") / F.lit(fraction))
