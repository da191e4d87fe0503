"""A table of current trip records kept up to date by a stream.

Every micro-batch adds its own part to the table, ``batch_id=<n>``: the latest
record the batch holds of each trip and how often it was delivered.  Parts
written earlier are never touched, and a batch that runs again after a failure
replaces only its own, so no delivery is lost or counted twice.  Reading the
table takes the latest record of each trip over all parts; the result does not
depend on how the records were shared out between batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripscope.operators.dedup import latest_deliveries


def start_trip_table(
    stream: DataFrame, table_path: str, checkpoint_path: str, available_now: bool = True
) -> StreamingQuery:
    """Keep the table at ``table_path`` current with a stream of trip records."""

    def add_part(batch: DataFrame, batch_id: int) -> None:
        part = f"{table_path.rstrip('/')}/batch_id={batch_id}"
        latest_deliveries(batch, count_as="deliveries").write.mode("overwrite").parquet(part)

    writer = stream.writeStream.foreachBatch(add_part).option("checkpointLocation", checkpoint_path)
    return writer.trigger(availableNow=True).start() if available_now else writer.start()


def read_trip_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The current record of every trip and the number of its deliveries."""
    parts = spark.read.parquet(table_path).drop("batch_id")
    columns = [c for c in parts.columns if c != "deliveries"]
    latest = parts.groupBy("trip_id").agg(
        F.max(F.struct("received_at", *[c for c in columns if c not in ("trip_id", "received_at")])).alias("latest"),
        F.sum("deliveries").alias("deliveries"),
    )
    return latest.select("trip_id", "latest.*", "deliveries").select(*columns, "deliveries")
