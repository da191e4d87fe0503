"""Saved count reports: ``key<TAB>count`` lines written by earlier runs.

A report is a folder named ``.../pickups_by_KIND_PERIOD`` holding one or more
part files.  Each line is trimmed of spaces, tabs and carriage returns and
split on runs of them; it is read as ``(key, n)`` only if it has exactly two
tokens and the second is a decimal integer within the signed 64-bit range.
Lines with no tokens are blank; everything else is malformed.  Counts above
2^31 and negative (wrapped) counts are kept as written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.functions.parsing import count_line_tokens, parse_count
from tripscope.sources.text_files import read_text_lines

_REPORT_NAME = r"pickups_by_([A-Za-z]+)_(\d{4}(?:-\d{2})?)$"


def report_kind_period(report: Column | str = "report") -> tuple[Column, Column]:
    """``kind`` and ``period`` from a report folder's last path segment
    ``pickups_by_KIND_PERIOD`` (null when the name has another form)."""
    c = F.col(report) if isinstance(report, str) else report
    last = F.regexp_extract(c, r"([^/]*)/?$", 1)
    kind = F.regexp_extract(last, _REPORT_NAME, 1)
    period = F.regexp_extract(last, _REPORT_NAME, 2)
    return F.when(kind != "", kind), F.when(period != "", period)


def parse_count_lines(lines: DataFrame) -> DataFrame:
    """Add ``status`` ('ok', 'blank' or 'malformed'), ``key`` and ``n``."""
    tokens = count_line_tokens("line")
    out = lines.withColumn("_cl_tokens", tokens).withColumn(
        "_cl_n", F.when(F.size("_cl_tokens") == 2, parse_count(F.get(F.col("_cl_tokens"), 1)))
    )
    status = (
        F.when(F.size("_cl_tokens") == 0, F.lit("blank"))
        .when(F.col("_cl_n").isNotNull(), F.lit("ok"))
        .otherwise(F.lit("malformed"))
    )
    ok = F.col("_cl_n").isNotNull()
    return out.select(
        *[c for c in lines.columns],
        status.alias("status"),
        F.when(ok, F.get(F.col("_cl_tokens"), 0)).alias("key"),
        F.col("_cl_n").alias("n"),
    )


def read_count_reports(spark: SparkSession, path: str) -> DataFrame:
    """``(report, file_name, line_no, line)`` for every report folder under
    ``path``; ``report`` is the folder relative to ``path``."""
    lines = read_text_lines(spark, path)
    return lines.select(
        F.regexp_extract("file_name", r"^(.*)/[^/]*$", 1).alias("report"),
        F.regexp_extract("file_name", r"([^/]*)$", 1).alias("file_name"),
        "line_no",
        "line",
    )
