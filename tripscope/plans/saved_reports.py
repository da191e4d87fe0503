"""Jobs over saved count reports (``key<TAB>count`` part files).

A report folder ``.../pickups_by_KIND_PERIOD`` is the output of an earlier
counting run.  These jobs parse the lines, rank each report on its own,
merge reports of the same kind and period, find each report's leaders and
summarise report health.  The line table ``count_lines`` holds
``(report, file_name, line_no, line)``; ``read_count_reports`` builds the
same table from folders of text files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.operators.ranking import keep_max, with_positions
from tripscope.sources.count_lines import parse_count_lines, read_count_reports, report_kind_period
from tripscope.sources.reports import check_outputs
from tripscope.sources.tables import read_table

_INT32_MAX = 2147483647


def count_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "count_lines")


def _rank_order(order: str):
    if order == "numeric":
        return ["n", "key", "file_name", "line_no"]
    if order == "text":
        return [F.col("n").cast("string"), "key", "file_name", "line_no"]
    raise ValueError("order must be 'numeric' or 'text'")


def ranked_parsed_counts(parsed: DataFrame, order: str = "numeric") -> DataFrame:
    """Readable lines of every report with their place inside the report."""
    ok = parsed.where(F.col("status") == "ok").select("report", "file_name", "line_no", "key", "n")
    return with_positions(ok, _rank_order(order), within=["report"])


def ranked_saved_counts(lines: DataFrame, order: str = "numeric") -> DataFrame:
    """As ``ranked_parsed_counts``, from the lines themselves."""
    return ranked_parsed_counts(parse_count_lines(lines), order)


def parse_saved_count_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every saved line with its status and, if readable, key and count."""
    return parse_count_lines(count_lines(spark, tables_dir)).select(
        "report", "file_name", "line_no", "status", "key", "n"
    )


def rank_saved_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys of every report ranked by ascending numeric count."""
    return ranked_saved_counts(count_lines(spark, tables_dir), "numeric")


def rank_saved_counts_text_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys of every report ranked by the count's decimal text."""
    return ranked_saved_counts(count_lines(spark, tables_dir), "text")


def merge_saved_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One total per (kind, period, key) over all reports and part files,
    with the number of reports holding the key."""
    ok = parse_count_lines(count_lines(spark, tables_dir)).where(F.col("status") == "ok")
    kind, period = report_kind_period("report")
    return ok.groupBy(kind.alias("kind"), period.alias("period"), "key").agg(
        F.sum("n").alias("n"), F.count_distinct("report").alias("reports")
    )


def busiest_key_per_saved_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every report, the key or keys with the largest summed count."""
    ok = parse_count_lines(count_lines(spark, tables_dir)).where(F.col("status") == "ok")
    totals = ok.groupBy("report", "key").agg(F.sum("n").alias("n"))
    return keep_max(totals, "n", within=["report"]).select("report", "key", "n")


def saved_count_report_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per report: files, lines, blank and malformed lines, distinct and
    repeated keys, total count, negative and over-32-bit counts."""
    parsed = parse_count_lines(count_lines(spark, tables_dir))
    ok = F.col("status") == "ok"
    per_report = parsed.groupBy("report").agg(
        F.count_distinct("file_name").alias("files"),
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("status") == "blank", 1)).alias("blank"),
        F.count(F.when(F.col("status") == "malformed", 1)).alias("malformed"),
        F.sum(F.when(ok, F.col("n"))).alias("total"),
        F.count(F.when(ok & (F.col("n") < 0), 1)).alias("negative"),
        F.count(F.when(ok & (F.col("n") > _INT32_MAX), 1)).alias("over_int32"),
    )
    per_key = parsed.where(ok).groupBy("report", "key").agg(F.count(F.lit(1)).alias("_lines"))
    keys = per_key.groupBy("report").agg(
        F.count(F.lit(1)).alias("keys"), F.count(F.when(F.col("_lines") > 1, 1)).alias("repeated_keys")
    )
    kind, period = report_kind_period("report")
    joined = per_report.join(keys, "report", "left")
    return joined.select(
        "report", kind.alias("kind"), period.alias("period"), "files", "lines", "blank", "malformed",
        F.coalesce("keys", F.lit(0)).cast("long").alias("keys"),
        F.coalesce("repeated_keys", F.lit(0)).cast("long").alias("repeated_keys"),
        "total", "negative", "over_int32",
    )


def write_ranked_reports(
    spark: SparkSession, input_path: str, output_root: str, malformed_path: str, order: str = "numeric"
) -> None:
    """Re-read saved report folders under ``input_path`` and write each one's
    ranking as ``n<TAB>key`` lines to its own folder under ``output_root``
    (``report=<name>``), replacing those folders; malformed lines that were
    left out are written to ``malformed_path``."""
    check_outputs([input_path], [output_root, malformed_path])
    lines = read_count_reports(spark, input_path)
    parsed = parse_count_lines(lines).persist()
    try:
        ranked = ranked_parsed_counts(parsed, order)
        (
            ranked.repartitionByRange("report", "position")
            .sortWithinPartitions("report", "position")
            .select("report", F.concat_ws("\t", F.col("n").cast("string"), "key").alias("value"))
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("report").text(output_root)
        )
        parsed.where(F.col("status") == "malformed").select("report", "file_name", "line_no", "line").write.mode(
            "overwrite"
        ).parquet(malformed_path)
    finally:
        parsed.unpersist()


# ---------------------------------------------------------------- the same results in DuckDB SQL

# DuckDB: every count line with its tokens, status, key and count.
PARSED_COUNT_LINES_CTE = """tok AS (
    SELECT report, file_name, line_no, line, regexp_extract_all(line, '[^ \\t\\r]+') AS t FROM count_lines
),
parsed AS (
    SELECT report, file_name, line_no,
           CASE WHEN len(t) = 2 AND regexp_full_match(t[2], '-?\\d+') THEN try_cast(t[2] AS BIGINT) END AS n0,
           t
    FROM tok
),
classified AS (
    SELECT report, file_name, line_no,
           CASE WHEN len(t) = 0 THEN 'blank' WHEN n0 IS NOT NULL THEN 'ok' ELSE 'malformed' END AS status,
           CASE WHEN n0 IS NOT NULL THEN t[1] END AS key, n0 AS n,
           regexp_extract(report, 'pickups_by_([A-Za-z]+)_(\\d{4}(-\\d{2})?)/?$', 1) AS kind0,
           regexp_extract(report, 'pickups_by_([A-Za-z]+)_(\\d{4}(-\\d{2})?)/?$', 2) AS period0
    FROM parsed
)"""

PARSE_COUNT_LINES_SQL = f"""
WITH {PARSED_COUNT_LINES_CTE}
SELECT report, file_name, line_no, status, key, n FROM classified
"""

RANK_SAVED_COUNTS_SQL = f"""
WITH {PARSED_COUNT_LINES_CTE}
SELECT report, file_name, line_no, key, n,
       (row_number() OVER (PARTITION BY report ORDER BY n, key, file_name, line_no))::INTEGER AS position
FROM classified WHERE status = 'ok'
"""

RANK_SAVED_COUNTS_TEXT_ORDER_SQL = f"""
WITH {PARSED_COUNT_LINES_CTE}
SELECT report, file_name, line_no, key, n,
       (row_number() OVER (PARTITION BY report ORDER BY n::VARCHAR, key, file_name, line_no))::INTEGER AS position
FROM classified WHERE status = 'ok'
"""

MERGE_SAVED_COUNTS_SQL = f"""
WITH {PARSED_COUNT_LINES_CTE}
SELECT nullif(kind0, '') AS kind, nullif(period0, '') AS period, key, sum(n)::BIGINT AS n,
       count(DISTINCT report)::BIGINT AS reports
FROM classified WHERE status = 'ok' GROUP BY 1, 2, 3
"""

BUSIEST_KEY_PER_SAVED_REPORT_SQL = f"""
WITH {PARSED_COUNT_LINES_CTE},
totals AS (SELECT report, key, sum(n)::BIGINT AS n FROM classified WHERE status = 'ok' GROUP BY 1, 2)
SELECT report, key, n FROM totals QUALIFY n = max(n) OVER (PARTITION BY report)
"""

SAVED_COUNT_REPORT_SUMMARY_SQL = f"""
WITH {PARSED_COUNT_LINES_CTE},
per_key AS (SELECT report, key, count(*) AS c FROM classified WHERE status = 'ok' GROUP BY 1, 2),
keys AS (SELECT report, count(*)::BIGINT AS keys, count(*) FILTER (WHERE c > 1)::BIGINT AS repeated_keys
         FROM per_key GROUP BY 1)
SELECT r.report, nullif(any_value(kind0), '') AS kind, nullif(any_value(period0), '') AS period,
       count(DISTINCT file_name)::BIGINT AS files, count(*)::BIGINT AS lines,
       count(*) FILTER (WHERE status = 'blank')::BIGINT AS blank,
       count(*) FILTER (WHERE status = 'malformed')::BIGINT AS malformed,
       coalesce(any_value(k.keys), 0)::BIGINT AS keys, coalesce(any_value(k.repeated_keys), 0)::BIGINT AS repeated_keys,
       sum(n) FILTER (WHERE status = 'ok')::BIGINT AS total,
       count(*) FILTER (WHERE status = 'ok' AND n < 0)::BIGINT AS negative,
       count(*) FILTER (WHERE status = 'ok' AND n > 2147483647)::BIGINT AS over_int32
FROM classified r LEFT JOIN keys k USING (report)
GROUP BY r.report
"""
