"""Alerts for sending companies that stop delivering trip records.

The stream's clock is the latest ``received_at`` of any record.  A sender is
silent once the clock is more than ``silence`` past its last delivery, so an
alert does not wait for the sender's next record.  Between micro-batches one
row per sender is kept: its last delivery, and whether the silence after it
was reported.  Alerts and kept rows of a batch lie under ``batch_id=<n>``; a
batch that runs again after a failure replaces its own.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripscope.operators.lineage import cut_lineage

KEPT = "vendor_id int, last timestamp_ntz, reported boolean, batch_id int"
HOUR = 3600


def _kept_before(spark: SparkSession, state_path: str, batch_id: int) -> DataFrame:
    try:
        kept = spark.read.schema(KEPT).parquet(state_path).where(F.col("batch_id") < batch_id)
        newest = kept.agg(F.max("batch_id")).first()[0]
        return kept.where(F.col("batch_id") == newest) if newest is not None else kept
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], KEPT)


def silences(deliveries: DataFrame, kept: DataFrame, silence: int = HOUR) -> DataFrame:
    """Last deliveries before a gap, and each sender's last one so far.

    ``deliveries`` has ``vendor_id`` and ``received_at``, none earlier than
    ``kept``.  They are first reduced to the first and last delivery of each
    stretch of ``silence`` seconds, within which no gap is long enough, so
    that a busy sender's records are not sorted.
    """
    stretch = F.floor(F.timestamp_diff("SECOND", F.lit("2000-01-01").cast("timestamp_ntz"), F.col("received_at")) / silence)
    runs = deliveries.groupBy("vendor_id", stretch.alias("stretch")).agg(
        F.min("received_at").alias("first"), F.max("received_at").alias("last")
    )
    runs = runs.select("vendor_id", "first", "last", F.lit(False).alias("reported"))
    runs = runs.union(kept.select("vendor_id", F.col("last").alias("first"), "last", "reported"))
    following = F.lead("first").over(Window.partitionBy("vendor_id").orderBy("first", "last", F.desc("reported")))
    runs = runs.select("vendor_id", "last", "reported", following.alias("following"))
    clock = runs.agg(F.max("last")).scalar()
    silent = F.timestamp_diff("MICROSECOND", F.col("last"), F.coalesce("following", clock)) > silence * 1_000_000
    return runs.withColumn("silent", silent).where(F.col("silent") | F.col("following").isNull())


def start_silent_sender_alerts(
    stream: DataFrame, output_path: str, state_path: str, checkpoint_path: str, silence: int = HOUR,
    available_now: bool = True,
) -> StreamingQuery:
    """Append an alert (``vendor_id``, ``silent_since``, ``alert_at``) to ``output_path`` for every silence.

    Records without a ``vendor_id`` only move the clock.
    """
    spark = stream.sparkSession
    output, state = output_path.rstrip("/"), state_path.rstrip("/")

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        found = cut_lineage(silences(batch, _kept_before(spark, state, batch_id), silence))
        new = found.where(F.col("silent") & ~F.col("reported") & F.col("vendor_id").isNotNull())
        new.select(
            "vendor_id", F.col("last").alias("silent_since"), F.timestamp_add("SECOND", F.lit(silence), "last").alias("alert_at")
        ).write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")
        last = found.where(F.col("following").isNull())
        last.select("vendor_id", "last", (F.col("reported") | F.col("silent")).alias("reported")).write.mode("overwrite").parquet(
            f"{state}/batch_id={batch_id}"
        )

    writer = stream.select("vendor_id", "received_at").writeStream.foreachBatch(each_batch)
    writer = writer.option("checkpointLocation", checkpoint_path)
    return writer.trigger(availableNow=True).start() if available_now else writer.start()
