"""Trip files sorted into one folder of text files per pickup month.

Jobs that read one month then open that month's folder only.  Lines keep their
text.  Every new file starts with a header line, because readers of trip files
drop the first line whatever it holds.
"""

from __future__ import annotations

import sys
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.functions.calendar import month_label
from tripscope.operators.aggregates import count_by
from tripscope.operators.lineage import checkpoint_dir
from tripscope.plans.raw_files import PARSED_LINES_CTE
from tripscope.sources.reports import check_outputs
from tripscope.sources.tables import read_table
from tripscope.sources.trip_lines import data_lines, scan_trip_files

cloudpickle.register_pickle_by_value(sys.modules[__name__])

HEADER = (
    "vendor,pickup_time,dropoff_time,riders,distance,pickup_lon,pickup_lat,rate,flag,dropoff_lon,dropoff_lat,"
    "payment,fare,extra,tax,tip,tolls,surcharge,total"
)


def _with_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows, and a header for each month at its first row in this task, which writes one file a month."""
    seen: set[str] = set()
    for batch in batches:
        new = [m for m in batch["month"].unique().to_pylist() if m not in seen]
        seen.update(new)
        columns = [pa.array(new, pa.string()), pa.array([HEADER] * len(new), pa.string()), pa.array([0] * len(new), pa.int32())]
        yield pa.record_batch(columns, names=["month", "value", "place"])
        yield pa.record_batch([*batch.columns, pa.array([1] * batch.num_rows, pa.int32())], names=["month", "value", "place"])


def write_months(lines: DataFrame, path: str) -> None:
    """Write the data lines of ``lines`` to ``path``, replacing it: folders ``month=yyyy-MM`` by pickup time,
    and ``month=unreadable``."""
    month = F.when(F.col("pickup_ts").isNotNull(), month_label("pickup_ts")).otherwise("unreadable")
    rows = data_lines(lines).select(month.alias("month"), F.col("line").alias("value"))
    rows = rows.mapInArrow(_with_headers, "month string, value string, place int")
    # Never null, or the writer would sort anew and could move the headers.
    rows = rows.withColumn("month", F.coalesce("month", F.lit("unreadable"))).sortWithinPartitions("month", "place")
    rows.select("month", "value").write.mode("overwrite").option("maxRecordsPerFile", 0).partitionBy("month").text(path)


def write_monthly_trip_files(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Rewrite the trip files under ``input_path`` by pickup month; refuses an output that overlaps the input."""
    check_outputs([input_path], [output_path])
    write_months(scan_trip_files(spark, input_path), output_path)


def read_months(spark: SparkSession, path: str) -> DataFrame:
    """``month`` and ``line`` of the files that ``write_months`` wrote, without their headers."""
    lines = scan_trip_files(spark, path).where("byte_offset != 0")
    return lines.select(F.regexp_extract("file_name", "month=([^/]+)/", 1).alias("month"), "line")


def monthly_trip_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The data lines of every pickup month, counted as read back from that month's files.

    The files stay under the checkpoint folder.
    """
    path = f"{checkpoint_dir(spark).rstrip('/')}/monthly-files-{uuid.uuid4().hex}"
    write_months(read_table(spark, tables_dir, "trip_lines"), path)
    return count_by(read_months(spark, path), "month", "line")


# The same result in DuckDB SQL.
MONTHLY_TRIP_FILES_SQL = f"""
WITH {PARSED_LINES_CTE}
SELECT coalesce(strftime(pickup_ts, '%Y-%m'), 'unreadable') AS month, line, count(*)::BIGINT AS n FROM parsed GROUP BY 1, 2
"""
