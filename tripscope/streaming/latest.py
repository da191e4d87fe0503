"""Latest delivery per trip on a stream, as signed changes.

A trip can be delivered several times; the delivery with the greatest
``received_at`` is the true one.  The latest deliveries are kept in files
beside the stream's checkpoint: each micro-batch adds one part with the latest
delivery it holds of every trip.  Few trips were delivered in earlier batches
too; those are found by their ids alone, and only their earlier values are
looked up.  The batch then gives a retraction of the old values (sign -1) and
the new values (sign +1); repeats and older deliveries give none.  Summing the
signs of any grouping gives counts over the latest deliveries only, whatever
order the records arrive in.

A batch that runs again after a failure reads the parts before it and replaces
only its own, so nothing is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _parts(checkpoint_path: str) -> str:
    return f"{checkpoint_path.rstrip('/')}/latest"


def _known_again(arrived: DataFrame, known: DataFrame, path: str) -> DataFrame:
    """The latest ``known`` delivery, as ``old``, of each trip that has ``arrived`` again; kept under ``path``."""
    spark, ids, records = known.sparkSession, f"{path}/ids", f"{path}/records"
    # Few trips arrive again: written first, so that their records are found without moving all others.
    again = known.select("trip_id").join(arrived.select("trip_id"), "trip_id", "left_semi").distinct()
    again.write.mode("overwrite").parquet(ids)
    found = known.join(spark.read.schema(again.schema).parquet(ids), "trip_id", "left_semi")
    found = found.groupBy("trip_id").agg(F.max("new").alias("old"))
    found.write.mode("overwrite").parquet(records)
    return spark.read.schema(found.schema).parquet(records)


def latest_delivery_deltas(
    batch: DataFrame, batch_id: int, values: dict[str, F.Column], checkpoint_path: str
) -> DataFrame:
    """Signed changes ``(trip_id, sign, <values>)`` that a micro-batch makes to
    the latest deliveries kept under ``checkpoint_path``.

    ``values`` maps output names to expressions over a trip record (e.g. the
    pickup month and cell).
    """
    spark, path = batch.sparkSession, _parts(checkpoint_path)
    record = F.struct("received_at", *[expr.alias(name) for name, expr in values.items()])
    latest = batch.groupBy("trip_id").agg(F.max(record).alias("new"))
    part = f"{path}/batch_id={batch_id}"
    latest.write.mode("overwrite").parquet(part)
    arrived = spark.read.schema(latest.schema).parquet(part)
    if batch_id == 0:
        changes = arrived.select("trip_id", F.lit(1).alias("sign"), F.col("new").alias("of"))
    else:
        known = spark.read.parquet(path).where(F.col("batch_id") < batch_id).select("trip_id", "new")
        old = _known_again(arrived, known, f"{checkpoint_path.rstrip('/')}/replaced/batch_id={batch_id}")
        changed = arrived.join(old, "trip_id", "left").where("old IS NULL OR new.received_at > old.received_at")
        signed = F.array(F.struct(F.lit(-1).alias("sign"), F.col("old").alias("of")), F.struct(F.lit(1).alias("sign"), F.col("new").alias("of")))
        changes = changed.select("trip_id", F.inline(signed)).where("of IS NOT NULL")
    return changes.select("trip_id", "sign", *[F.col("of")[name].alias(name) for name in values])


def read_latest_state(spark: SparkSession, checkpoint_path: str) -> DataFrame:
    """The latest delivery of every trip seen so far by the stream with this
    checkpoint: ``(trip_id, received_at, <values>)``."""
    parts = spark.read.parquet(_parts(checkpoint_path))
    return parts.groupBy("trip_id").agg(F.max("new").alias("new")).select("trip_id", "new.*")
