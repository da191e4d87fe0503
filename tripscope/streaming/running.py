"""Running aggregates maintained from a stream of signed changes.

Each micro-batch's changes are summed per group and merged into the previous
version of the result; the new version is written under
``<result>/batch_id=<n>``.  A replayed batch
(after a failure) rebuilds the same version from the same inputs, so nothing
is counted twice, and the newest version is the current result.  Groups whose
count returns to zero stay in the versions, so that a version is never empty
once a group was counted, and are left out when the result is read.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def read_running_result(spark: SparkSession, result_path: str) -> DataFrame:
    """The newest version of a running result."""
    versions = spark.read.parquet(result_path)
    newest = versions.agg(F.max("batch_id")).scalar()
    return versions.where((F.col("batch_id") == newest) & F.col("_counted")).drop("batch_id", "_counted")


def _merge_batch(
    spark: SparkSession, changes: DataFrame, batch_id: int, result_path: str, keys: Sequence[str],
    sums: dict[str, F.Column], count: str,
) -> None:
    delta = changes.groupBy(*keys).agg(*[F.sum(expr).alias(name) for name, expr in sums.items()])
    try:
        versions = spark.read.parquet(result_path)
        previous = versions.where(F.col("batch_id") == versions.where(F.col("batch_id") < batch_id)
                                  .agg(F.max("batch_id")).scalar()).drop("batch_id", "_counted")
        merged = previous.unionByName(delta).groupBy(*keys).agg(*[F.sum(n).alias(n) for n in sums])
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "UNABLE_TO_INFER_SCHEMA" not in str(err):
            raise
        merged = delta
    (
        merged.withColumn("_counted", F.coalesce(F.col(count) != 0, F.lit(False)))
        .write.mode("overwrite")
        .parquet(f"{result_path.rstrip('/')}/batch_id={batch_id}")
    )


def run_running_aggregate(
    stream: DataFrame, changes: Callable[[DataFrame, int], DataFrame], keys: Sequence[str], sums: dict[str, F.Column],
    count: str, result_path: str, checkpoint_path: str, available_now: bool = True, processing_time: str | None = None,
) -> StreamingQuery:
    """Start a query that keeps ``sum(expr)`` per ``keys`` in ``result_path``.

    ``changes`` gives the signed changes of a micro-batch of ``stream`` and its
    number; ``count`` names the sum whose zero drops a group.  Returns the
    started query."""
    spark = stream.sparkSession

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        _merge_batch(spark, changes(batch, batch_id), batch_id, result_path, keys, sums, count)

    writer = stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint_path)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
