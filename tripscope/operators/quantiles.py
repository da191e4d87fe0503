"""Exact quantiles by rank, spread over the cluster.

The q-quantile of n values is the value at 1-based place ``ceil(q * n)`` in
ascending order.  Instead of sorting all values of a group in one task, the
values are first counted per distinct value (a partial aggregate, so a hot
value costs one row per task), the counts are ranked with running sums and
the place is located in that much smaller table.  The running sums use
``with_positions``-style range partitioning of the distinct values, so no
group is gathered into one task either.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripscope.operators.lineage import cut_lineage
from tripscope.operators.ranking import range_partitions


def running_counts(df: DataFrame, value: str, within: Sequence[str]) -> DataFrame:
    """Each distinct ``value`` of a group with its rows, ``n_value``, and all rows of values up to it, ``n_upto``.

    Running sums are taken per range partition of the distinct values and
    corrected by the totals of earlier partitions, so no task holds a group.
    """
    within = list(within)
    freq = df.groupBy(*within, value).agg(F.count(F.lit(1)).alias("n_value"))
    keys = [F.col(c) for c in within] + [F.col(value)]
    tagged = (
        freq.repartitionByRange(range_partitions(df.sparkSession), *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_q_part", F.spark_partition_id())
    )
    if df.sparkSession.conf.get("spark.sql.exchange.reuse", "true").lower() == "false":
        tagged = cut_lineage(tagged)
    local = Window.partitionBy(*within, "_q_part").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    tagged = tagged.withColumn("_q_local", F.sum("n_value").over(local))
    per_part = tagged.groupBy(*within, "_q_part").agg(F.sum("n_value").alias("_q_part_cnt"))
    before = Window.partitionBy(*within).orderBy("_q_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        *within, "_q_part", F.coalesce(F.sum("_q_part_cnt").over(before), F.lit(0)).alias("_q_before")
    )
    return tagged.join(offsets, [*within, "_q_part"]).select(
        *within, value, "n_value", (F.col("_q_before") + F.col("_q_local")).alias("n_upto")
    )


def exact_quantiles(
    df: DataFrame, value: str, qs: Sequence[float], within: Sequence[str] = ()
) -> DataFrame:
    """One row per group: ``within`` columns, ``n`` and ``q_0``, ``q_1``, ...

    Nulls in ``value`` must be filtered by the caller.  Groups with no values
    give no row.
    """
    within = list(within)
    whole = not within
    if whole:
        df, within = df.withColumn("_q_all", F.lit(0)), ["_q_all"]
    cum = running_counts(df, value, within)
    totals = df.groupBy(*within).agg(F.count(F.lit(1)).alias("n"))
    # Over a whole table the totals are one row: broadcast it, or the constant
    # join key would send every value to one task.  Per-group totals hold one
    # row per group and are left to adaptive execution (broadcast when small,
    # skewed partitions split otherwise).
    cum = cum.join(F.broadcast(totals) if whole else totals, within)
    # The value at place p is the one whose run of places (upto - rows, upto] holds p.
    picks = []
    for i, q in enumerate(qs):
        place = F.ceil(F.lit(q) * F.col("n"))
        hit = (F.col("n_upto") - F.col("n_value") < place) & (place <= F.col("n_upto"))
        picks.append(F.max(F.when(hit, F.col(value))).alias(f"q_{i}"))
    out = cum.groupBy(*within, "n").agg(*picks)
    return out.drop("_q_all") if whole else out
