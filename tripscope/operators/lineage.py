"""Cutting lineage of iterative jobs.

Iterative algorithms (label propagation, clustering) build a longer plan on
every step.  Their intermediate tables are checkpointed into the shared
folder the cluster names in ``spark.checkpoint.dir`` so that a lost executor
costs one step, not the whole history.  The folder is read from the session
and only when it is unset is a folder under the SQL warehouse (the shared
table storage of the cluster) used instead.  A machine-local folder would not
survive the loss of that machine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; raises if none is configured."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
        if not warehouse:
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        path = warehouse.rstrip("/") + "/_checkpoints"
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
