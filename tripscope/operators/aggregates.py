"""Labelled means and keyed counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_mean(df: DataFrame, value: Column | str, label: str) -> DataFrame:
    """``(metric, value)``: the arithmetic mean of ``value`` under one label.

    Null values are left out.  Grouping by the constant label (instead of a
    bare global aggregate) means that no input rows give no output row.  The
    average is computed in double from a partial (sum, count) per task, so it
    is the true mean whatever the split layout.
    """
    value = F.col(value) if isinstance(value, str) else value
    return (
        df.where(value.isNotNull())
        .groupBy(F.lit(label).alias("metric"))
        .agg(F.avg(value.cast("double")).alias("value"))
    )


def count_by(df: DataFrame, *keys: Column | str, name: str = "n") -> DataFrame:
    """Rows per key as a 64-bit count; Spark adds the map-side partial count."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
