"""Columns that a pipeline stage carries along."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

OWN = frozenset(("doc_id", "text", "lang", "source", "n_chars"))
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def carries_other_columns(stage: Stage) -> Stage:
    """Let a stage that returns the columns of its documents carry any others unchanged, whatever their names.

    Other columns go by made-up names inside, so none can clash with those
    that the stage adds for itself.
    """

    @wraps(stage)
    def carried(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
        inside = [c if c in OWN else f"carried_column_{i}" for i, c in enumerate(docs.columns)]
        return stage(spark, docs.toDF(*inside), tables_dir).select(*inside).toDF(*docs.columns)

    return carried
