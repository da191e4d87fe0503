"""Positions, ties at the maximum and top-k without a single-task window.

A ``row_number()`` over an unpartitioned window moves every row into one task.
``with_positions`` gives the same 1-based places with the work spread out:

1. range-partition the rows on ``(within..., order...)`` and sort each
   partition -- one range shuffle, balanced by Spark's sampling;
2. tag each row with its partition and ``monotonically_increasing_id`` (which
   counts rows inside a partition);
3. count rows per ``(group, partition)`` -- at most one row per partition and
   group -- and turn the counts into running offsets with a small window;
4. join the offsets back: place = offset + index inside the partition + 1.

Both uses of the tagged rows share one range exchange (Spark reuses it), so
partition numbers agree.  For that neither use may drop a column: every column
is a sort key, those not asked for last, where a total order never looks at
them.  An explicit partition count, the session's shuffle partitions, keeps
adaptive execution from re-cutting the ranges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripscope.operators.lineage import cut_lineage


def _cols(cols: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def range_partitions(spark) -> int:
    """Ranges for a range shuffle: as many as other shuffles have partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _sortable(df: DataFrame, column: str) -> bool:
    """Whether Spark can order the column's values (it cannot order maps and variants)."""
    kind = df.schema[column].dataType.simpleString()
    return not any(word in kind for word in ("map<", "variant", "interval"))


def with_positions(
    df: DataFrame,
    order_by: Sequence[Column | str],
    within: Sequence[str] = (),
    name: str = "position",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the 1-based place of each row inside its ``within`` group
    when rows are ordered by ``order_by``.  The order must be total (unique per
    row) for the places to be deterministic.  Pass only the columns you need:
    all of them go through the range shuffle."""
    if num_partitions is None:
        num_partitions = range_partitions(df.sparkSession)
    named = {c for c in [*within, *order_by] if isinstance(c, str)}
    others = [c for c in df.columns if c not in named]
    keys = _cols([*within, *order_by, *(f"`{c}`" for c in others if _sortable(df, c))])
    tagged = (
        df.repartitionByRange(num_partitions, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_pos_part", F.spark_partition_id())
        .withColumn("_pos_row", F.monotonically_increasing_id())
    )
    reuse = df.sparkSession.conf.get("spark.sql.exchange.reuse", "true").lower() != "false"
    if not reuse or not all(_sortable(df, c) for c in others):
        # The two uses below must see the same ranges.  Where they cannot share
        # one range shuffle, the tagged rows are materialised once.
        tagged = cut_lineage(tagged)
    per_part = tagged.groupBy(*within, "_pos_part").agg(
        F.count(F.lit(1)).alias("_pos_cnt"), F.min("_pos_row").alias("_pos_first")
    )
    before = Window.partitionBy(*within).orderBy("_pos_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        *within,
        "_pos_part",
        "_pos_first",
        F.coalesce(F.sum("_pos_cnt").over(before), F.lit(0)).alias("_pos_before"),
    )
    # Null-safe on the group columns, so a null group keeps its rows.
    t, o = tagged.alias("_pos_t"), offsets.alias("_pos_o")
    cond = [F.col(f"_pos_t.{c}").eqNullSafe(F.col(f"_pos_o.{c}")) for c in within]
    cond.append(F.col("_pos_t._pos_part") == F.col("_pos_o._pos_part"))
    joined = t.join(o, cond).select("_pos_t.*", "_pos_o._pos_first", "_pos_o._pos_before")
    place = (F.col("_pos_before") + F.col("_pos_row") - F.col("_pos_first") + 1).cast("int")
    return joined.withColumn(name, place).drop("_pos_part", "_pos_row", "_pos_first", "_pos_before")


def keep_max(df: DataFrame, value: str, within: Sequence[str] = ()) -> DataFrame:
    """Rows whose ``value`` equals the maximum of their group; ties all kept.

    The maxima (one row per group) are joined back on ``(within..., value)``:
    an equi-join against a side of one row per group, which Spark broadcasts
    once its measured size is small (adaptive execution), so the counted rows
    are not shuffled again.  No rows give no output.
    """
    maxima = df.groupBy(*within).agg(F.max(value).alias(value))
    return df.join(maxima, [*within, value], "left_semi")


def top_k(df: DataFrame, k: int, order_by: Sequence[Column | str], rank: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order_by`` with a 1-based ``rank``.

    ``orderBy(...).limit(k)`` plans as TakeOrderedAndProject: every task keeps
    its own best ``k`` and only those reach the final merge, so at most
    ``k`` rows per task move.  Numbering the ``k`` survivors in one task is
    bounded by ``k``.
    """
    if k <= 0:
        raise ValueError("k must be positive")
    order = _cols(order_by)
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))
