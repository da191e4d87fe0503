"""Jobs over raw comma-separated trip files.

Each analysis exists twice: as a query over a line table (``trip_lines``:
``file_name, byte_offset, line``) that returns a DataFrame, and as a job that
reads the text files themselves and publishes tab-separated reports.  Both
share the line rules of ``tripscope.sources.trip_lines``: non-input files,
first lines and blank lines are skipped; repeated lines count each time.

Malformed lines follow a policy: ``on_malformed='drop'`` leaves out lines
whose needed fields are unreadable, ``'fail'`` stops the job on the first
such line.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.functions.calendar import elapsed_seconds, in_period, month_label, weekday_name, year_label
from tripscope.functions.location import has_location, location_cell
from tripscope.operators.aggregates import count_by, labelled_mean
from tripscope.operators.lineage import checkpoint_dir
from tripscope.operators.ranking import with_positions
from tripscope.plans.trip_analyses import rank_order, trip_duration
from tripscope.sources.reports import check_outputs, write_count_report, write_pairs
from tripscope.sources.tables import read_table
from tripscope.sources.trip_lines import (
    classify_trip_lines,
    data_lines,
    read_trip_files,
    scan_trip_files,
    typed_trip_rows,
    usable_rows,
)


def trip_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The line table of a data folder."""
    return read_table(spark, tables_dir, "trip_lines")


# Fields a line needs for reports that read only its first ones: up to the distance, up to the pickup time.
DISTANCE_FIELDS = 5
PICKUP_FIELDS = 2

# ---------------------------------------------------------------- DataFrame level


def mean_distance_from_lines(
    lines: DataFrame, year: int = 2016, month: int | None = None, on_malformed: str = "drop"
) -> DataFrame:
    rows = usable_rows(lines, ["trip_distance"], on_malformed, DISTANCE_FIELDS)
    rows = rows.where(in_period("pickup_ts", year, month))
    return labelled_mean(rows, "trip_distance", "Average Distance")


def mean_duration_from_lines(
    lines: DataFrame, year: int = 2016, month: int | None = 1, mode: str = "elapsed", on_malformed: str = "drop"
) -> DataFrame:
    rows = usable_rows(lines, ["dropoff_ts"], on_malformed).where(in_period("pickup_ts", year, month))
    return labelled_mean(rows, trip_duration(mode), "Average Duration")


def location_counts_from_lines(
    lines: DataFrame, year: int = 2016, month: int | None = None, on_malformed: str = "drop"
) -> DataFrame:
    rows = usable_rows(lines, ["pickup_lon", "pickup_lat"], on_malformed).where(
        in_period("pickup_ts", year, month) & has_location()
    )
    return count_by(rows, location_cell().alias("key"))


def weekday_counts_from_lines(
    lines: DataFrame, year: int = 2016, month: int | None = 1, on_malformed: str = "drop"
) -> DataFrame:
    rows = usable_rows(lines, [], on_malformed, PICKUP_FIELDS).where(in_period("pickup_ts", year, month))
    return count_by(rows, weekday_name("pickup_ts").alias("key"))


def monthly_location_counts_from_lines(lines: DataFrame, on_malformed: str = "drop") -> DataFrame:
    rows = usable_rows(lines, ["pickup_lon", "pickup_lat"], on_malformed).where(has_location())
    return count_by(rows, month_label("pickup_ts").alias("month"), location_cell().alias("key"))


def monthly_weekday_counts_from_lines(lines: DataFrame, on_malformed: str = "drop") -> DataFrame:
    rows = usable_rows(lines, [], on_malformed)
    return count_by(rows, month_label("pickup_ts").alias("month"), weekday_name("pickup_ts").alias("key"))


def period_means_from_lines(lines: DataFrame) -> DataFrame:
    """Mean distance per pickup year and mean elapsed duration per pickup
    month, from one scan of the lines (``metric, period, n, value``)."""
    measures = F.inline(
        F.array(
            F.struct(
                F.lit("Average Distance").alias("metric"), year_label("pickup_ts").alias("period"),
                F.col("trip_distance").cast("double").alias("_v"),
            ),
            F.struct(
                F.lit("Average Duration").alias("metric"), month_label("pickup_ts").alias("period"),
                elapsed_seconds("pickup_ts", "dropoff_ts").cast("double").alias("_v"),
            ),
        )
    )
    return (
        typed_trip_rows(lines).select(measures).where(F.col("_v").isNotNull())
        .groupBy("metric", "period")
        .agg(F.count(F.lit(1)).alias("n"), F.avg("_v").alias("value"))
    )


def all_reports_from_lines(lines: DataFrame) -> DataFrame:
    """The two means and three ranked counts with their default periods, from
    one scan of the lines: ``(report, key, n, value, position)``.

    Every data line gives one entry to each report that can read the fields it
    uses, and that finds as many fields as it asks for alone.  A mean has its label as ``key`` and no ``position``, a count no
    ``value``.
    """
    year, month = in_period("pickup_ts", 2016), in_period("pickup_ts", 2016, 1)
    whole = F.col("n_fields") >= 7

    def entry(report, applies, key, value=None):
        value = F.lit(None) if value is None else value
        return F.struct(
            F.lit(report).alias("report"), F.when(applies, key).alias("key"), value.cast("double").alias("_v")
        )

    entries = F.inline(
        F.array(
            entry("mean_distance_year_report", year & F.col("trip_distance").isNotNull(), F.lit("Average Distance"),
                  F.col("trip_distance")),
            entry("mean_duration_month_report", month & whole & F.col("dropoff_ts").isNotNull(), F.lit("Average Duration"),
                  elapsed_seconds("pickup_ts", "dropoff_ts")),
            entry("location_count_report_year", year & has_location(), location_cell()),
            entry("location_count_report_month", month & has_location(), location_cell()),
            entry("weekday_count_report_month", month, weekday_name("pickup_ts")),
        )
    )
    results = (
        data_lines(lines).where(F.col("pickup_ts").isNotNull()).select(entries).where(F.col("key").isNotNull())
        .groupBy("report", "key").agg(F.count(F.lit(1)).alias("n"), F.avg("_v").alias("value"))
    )
    place = F.when(~F.col("report").startswith("mean_"), F.col("position"))
    return with_positions(results, ["n", "key"], within=["report"]).select(
        "report", "key", "n", "value", place.alias("position")
    )


# ---------------------------------------------------------------- queries over the line table


def ingest_trip_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed trip rows from the raw lines (readable lines only)."""
    return typed_trip_rows(trip_lines(spark, tables_dir))


def malformed_trip_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data lines that cannot be read in full, with the first reason."""
    rows = data_lines(trip_lines(spark, tables_dir)).where(F.col("reason").isNotNull())
    return rows.select("file_name", "byte_offset", "reason", "line")


def mean_distance_year_report(
    spark: SparkSession, tables_dir: str, year: int = 2016, on_malformed: str = "drop"
) -> DataFrame:
    """Mean distance of lines picked up in ``year``."""
    return mean_distance_from_lines(trip_lines(spark, tables_dir), year, None, on_malformed)


def mean_duration_month_report(
    spark: SparkSession, tables_dir: str, year: int = 2016, month: int = 1, mode: str = "elapsed",
    on_malformed: str = "drop",
) -> DataFrame:
    """Mean duration of lines picked up in one month."""
    return mean_duration_from_lines(trip_lines(spark, tables_dir), year, month, mode, on_malformed)


def location_count_report_year(spark: SparkSession, tables_dir: str, year: int = 2016) -> DataFrame:
    """Ranked pickups per location cell of the lines picked up in ``year``."""
    counts = location_counts_from_lines(trip_lines(spark, tables_dir), year)
    return with_positions(counts, rank_order("numeric")).select("key", "n", "position")


def location_count_report_month(spark: SparkSession, tables_dir: str, year: int = 2016, month: int = 1) -> DataFrame:
    """Ranked pickups per location cell of the lines picked up in one month."""
    counts = location_counts_from_lines(trip_lines(spark, tables_dir), year, month)
    return with_positions(counts, rank_order("numeric")).select("key", "n", "position")


def weekday_count_report_month(
    spark: SparkSession, tables_dir: str, year: int = 2016, month: int = 1, order: str = "numeric"
) -> DataFrame:
    """Ranked pickups per weekday of the lines picked up in one month."""
    counts = weekday_counts_from_lines(trip_lines(spark, tables_dir), year, month)
    return with_positions(counts, rank_order(order)).select("key", "n", "position")


def location_count_reports_all_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranked pickups per location cell for every pickup month present."""
    counts = monthly_location_counts_from_lines(trip_lines(spark, tables_dir))
    return with_positions(counts, ["n", "key"], within=["month"]).select("month", "key", "n", "position")


def weekday_count_reports_all_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranked pickups per weekday for every pickup month present."""
    counts = monthly_weekday_counts_from_lines(trip_lines(spark, tables_dir))
    return with_positions(counts, ["n", "key"], within=["month"]).select("month", "key", "n", "position")


def trip_line_period_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean distance per year and mean elapsed duration per month."""
    return period_means_from_lines(trip_lines(spark, tables_dir)).select("metric", "period", "n", "value")


def all_trip_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All five reports at once; ``report`` is the name of the query that gives it alone."""
    return all_reports_from_lines(trip_lines(spark, tables_dir))


def pickups_by_location_from_ingested(spark: SparkSession, tables_dir: str, year: int = 2016) -> DataFrame:
    """Ranked pickups per location cell, counted over the typed trip table that
    the ingest writes; the table stays under the checkpoint folder."""
    table = f"{checkpoint_dir(spark).rstrip('/')}/ingested-trips-{uuid.uuid4().hex}"
    ingest_trip_lines(spark, tables_dir).write.parquet(table)
    rows = spark.read.parquet(table).where(in_period("pickup_ts", year) & has_location())
    return with_positions(count_by(rows, location_cell().alias("key")), ["n", "key"]).select("key", "n", "position")


def trip_file_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: whether it is input, whether its first line is a trip, and
    how many of the other lines are blank, malformed or good; total bytes."""
    c = classify_trip_lines(trip_lines(spark, tables_dir))
    later = ~F.col("is_first")
    first_is_trip = F.col("is_first") & (F.col("n_fields") >= 7) & F.col("pickup_ts").isNotNull()
    blank = later & F.col("is_blank")
    malformed = later & ~F.col("is_blank") & F.col("reason").isNotNull()
    summary = c.groupBy("file_name").agg(
        F.first("is_input").alias("is_input"),
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.max(first_is_trip), F.lit(False)).alias("first_line_trip"),
        F.count(F.when(later, 1)).alias("_later"),
        F.count(F.when(blank, 1)).alias("blank"),
        F.count(F.when(malformed, 1)).alias("malformed"),
        F.sum(F.octet_length("line") + 1).cast("long").alias("bytes"),
    )
    return summary.select(
        "file_name", "is_input", "lines", "first_line_trip", "blank", "malformed",
        (F.col("_later") - F.col("blank") - F.col("malformed")).alias("good"), "bytes",
    )


def duplicate_trip_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data line texts occurring more than once across the input files.

    Lines are counted by a 256-bit hash, so their texts are not shuffled; the
    text of a repeated line is then fetched from its first occurrence.
    Partial aggregation per task keeps a line repeated everywhere (a header
    copied into many files) from gathering its occurrences in one task.
    """
    lines = trip_lines(spark, tables_dir)
    digest = F.unhex(F.sha2("line", 256)).alias("_digest")
    repeated = (
        data_lines(lines).select(digest, "file_name", "byte_offset")
        .groupBy("_digest")
        .agg(
            F.count(F.lit(1)).alias("occurrences"),
            F.count_distinct("file_name").alias("files"),
            F.min(F.struct("file_name", "byte_offset")).alias("_first"),
        )
        .where(F.col("occurrences") >= 2)
        .select("_digest", "occurrences", "files", "_first.file_name", "_first.byte_offset")
    )
    # A line table may hold the same line of a file twice.
    texts = lines.select("file_name", "byte_offset", digest, "line")
    found = texts.join(repeated, ["file_name", "byte_offset", "_digest"]).dropDuplicates(["_digest"])
    return found.select(
        "line", "occurrences", "files",
        F.col("file_name").alias("first_file"), F.col("byte_offset").alias("first_offset"),
    )


# ---------------------------------------------------------------- jobs over text files


def ingest_trip_files(
    spark: SparkSession, input_path: str, output_path: str, quarantine_path: str
) -> None:
    """Parse the trip files under ``input_path`` into a Parquet trip table at
    ``output_path`` and write malformed data lines (with their reason) to
    ``quarantine_path``; both replace earlier output.  The lines are parsed
    once and persisted for both writes."""
    check_outputs([input_path], [output_path, quarantine_path])
    cached: list[DataFrame] = []
    lines = data_lines(read_trip_files(spark, input_path, cached)).persist()
    cached.append(lines)
    try:
        lines.where((F.col("n_fields") >= 7) & F.col("pickup_ts").isNotNull()).select(
            "file_name", "byte_offset", "pickup_ts", "dropoff_ts", "trip_distance", "pickup_lon", "pickup_lat"
        ).write.mode("overwrite").parquet(output_path)
        lines.where(F.col("reason").isNotNull()).select("file_name", "byte_offset", "reason", "line").write.mode(
            "overwrite"
        ).parquet(quarantine_path)
    finally:
        for df in cached:
            df.unpersist()


def write_mean_distance_report(
    spark: SparkSession, input_path: str, output_path: str, year: int = 2016, month: int | None = None,
    on_malformed: str = "drop",
) -> None:
    """``Average Distance<TAB>mean`` for the period, from the trip files."""
    check_outputs([input_path], [output_path])
    mean = mean_distance_from_lines(scan_trip_files(spark, input_path), year, month, on_malformed)
    write_pairs(mean, "metric", "value", output_path)


def write_mean_duration_report(
    spark: SparkSession, input_path: str, output_path: str, year: int = 2016, month: int | None = 1,
    mode: str = "elapsed", on_malformed: str = "drop",
) -> None:
    """``Average Duration<TAB>mean`` for the period, from the trip files."""
    check_outputs([input_path], [output_path])
    mean = mean_duration_from_lines(scan_trip_files(spark, input_path), year, month, mode, on_malformed)
    write_pairs(mean, "metric", "value", output_path)


def write_location_count_report(
    spark: SparkSession, input_path: str, count_path: str, ranked_path: str, year: int = 2016,
    month: int | None = None, on_malformed: str = "drop",
) -> None:
    """Count table and ascending ranking of pickups per cell, from the files."""
    check_outputs([input_path], [count_path, ranked_path])
    counts = location_counts_from_lines(scan_trip_files(spark, input_path), year, month, on_malformed)
    write_count_report(counts, count_path, ranked_path, rank_order("numeric"), inputs=[input_path])


def write_weekday_count_report(
    spark: SparkSession, input_path: str, count_path: str, ranked_path: str, year: int = 2016,
    month: int | None = 1, order: str = "numeric", on_malformed: str = "drop",
) -> None:
    """Count table and ranking (numeric or text order) of pickups per weekday."""
    check_outputs([input_path], [count_path, ranked_path])
    counts = weekday_counts_from_lines(scan_trip_files(spark, input_path), year, month, on_malformed)
    write_count_report(counts, count_path, ranked_path, rank_order(order), inputs=[input_path])


def _write_monthly_reports(counts: DataFrame, count_root: str, ranked_root: str) -> None:
    """One folder per month under each root (``month=yyyy-MM``); only the
    months present are replaced (dynamic partition overwrite)."""
    counts = counts.persist()
    try:
        (
            counts.repartitionByRange("month", "key")
            .sortWithinPartitions("month", "key")
            .select("month", F.concat_ws("\t", "key", F.col("n").cast("string")).alias("value"))
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("month").text(count_root)
        )
        (
            counts.repartitionByRange("month", "n", "key")
            .sortWithinPartitions("month", "n", "key")
            .select("month", F.concat_ws("\t", F.col("n").cast("string"), "key").alias("value"))
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("month").text(ranked_root)
        )
    finally:
        counts.unpersist()


def write_monthly_location_reports(
    spark: SparkSession, input_path: str, count_root: str, ranked_root: str, on_malformed: str = "drop"
) -> None:
    """Location count and ranked reports for every month, in one pass."""
    check_outputs([input_path], [count_root, ranked_root])
    counts = monthly_location_counts_from_lines(scan_trip_files(spark, input_path), on_malformed)
    _write_monthly_reports(counts, count_root, ranked_root)


def write_monthly_weekday_reports(
    spark: SparkSession, input_path: str, count_root: str, ranked_root: str, on_malformed: str = "drop"
) -> None:
    """Weekday count and ranked reports for every month, in one pass."""
    check_outputs([input_path], [count_root, ranked_root])
    counts = monthly_weekday_counts_from_lines(scan_trip_files(spark, input_path), on_malformed)
    _write_monthly_reports(counts, count_root, ranked_root)


def write_all_reports(spark: SparkSession, input_path: str, output_root: str) -> None:
    """Publish the two means and three count reports from one pass over the
    trip files: ``<output_root>/<report>`` for a mean, ``<report>/counts`` and
    ``<report>/ranked`` for a count.  Earlier output is replaced, and the first
    report that fails stops the job."""
    check_outputs([input_path], [output_root])
    results = all_reports_from_lines(scan_trip_files(spark, input_path)).persist()
    root = output_root.rstrip("/")
    try:
        for report in ("mean_distance_year_report", "mean_duration_month_report"):
            write_pairs(results.where(F.col("report") == report), "key", "value", f"{root}/{report}")
        for report in ("location_count_report_year", "location_count_report_month", "weekday_count_report_month"):
            counts = results.where(F.col("report") == report)
            write_pairs(counts, "key", "n", f"{root}/{report}/counts", order_by=["key"])
            write_pairs(counts, "n", "key", f"{root}/{report}/ranked", order_by=["position"])
    finally:
        results.unpersist()


def write_period_means(spark: SparkSession, input_path: str, output_root: str) -> None:
    """``metric<TAB>value`` files, one folder per period, from one pass."""
    check_outputs([input_path], [output_root])
    means = period_means_from_lines(scan_trip_files(spark, input_path))
    (
        means.select("period", F.concat_ws("\t", "metric", F.col("value").cast("string")).alias("value"))
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("period").text(output_root)
    )


# ---------------------------------------------------------------- the same results in DuckDB SQL

_BLANKS = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"

# DuckDB: data lines of input files, split and parsed, with the first failing check.
PARSED_LINES_CTE = f"""data AS (
    SELECT file_name, byte_offset, line, string_split(line, ',') AS f
    FROM trip_lines
    WHERE byte_offset <> 0
      AND NOT (regexp_extract(file_name, '[^/]*$') LIKE '\\_%' ESCAPE '\\'
               OR regexp_extract(file_name, '[^/]*$') LIKE '.%')
      AND trim(line, {_BLANKS}) <> ''
),
parsed AS (
    SELECT file_name, byte_offset, line, len(f) AS n_fields,
           CASE WHEN regexp_full_match(trim(f[2], {_BLANKS}), '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')
                THEN try_cast(trim(f[2], {_BLANKS}) AS TIMESTAMP) END AS pickup_ts,
           CASE WHEN regexp_full_match(trim(f[3], {_BLANKS}), '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')
                THEN try_cast(trim(f[3], {_BLANKS}) AS TIMESTAMP) END AS dropoff_ts,
           CASE WHEN regexp_full_match(trim(f[5], {_BLANKS}), '[+-]?(\\d+(\\.\\d*)?|\\.\\d+)([eE][+-]?\\d+)?')
                THEN try_cast(trim(f[5], {_BLANKS}) AS FLOAT) END AS trip_distance,
           CASE WHEN regexp_full_match(trim(f[6], {_BLANKS}), '[+-]?(\\d+(\\.\\d*)?|\\.\\d+)([eE][+-]?\\d+)?')
                THEN try_cast(trim(f[6], {_BLANKS}) AS FLOAT) END AS pickup_lon,
           CASE WHEN regexp_full_match(trim(f[7], {_BLANKS}), '[+-]?(\\d+(\\.\\d*)?|\\.\\d+)([eE][+-]?\\d+)?')
                THEN try_cast(trim(f[7], {_BLANKS}) AS FLOAT) END AS pickup_lat
    FROM data
),
readable AS (SELECT * FROM parsed WHERE pickup_ts IS NOT NULL),
typed AS (SELECT * FROM readable WHERE n_fields >= 7)"""

_CELL = "printf('(%.4f,%.4f)', round(pickup_lat::DOUBLE, 4), round(pickup_lon::DOUBLE, 4))"
_LOCATED = "pickup_lat IS NOT NULL AND pickup_lon IS NOT NULL AND NOT (pickup_lat = 0 AND pickup_lon = 0)"
_Y2016 = "pickup_ts >= TIMESTAMP '2016-01-01' AND pickup_ts < TIMESTAMP '2017-01-01'"
_JAN = "pickup_ts >= TIMESTAMP '2016-01-01' AND pickup_ts < TIMESTAMP '2016-02-01'"

INGEST_TRIP_LINES_SQL = f"""
WITH {PARSED_LINES_CTE}
SELECT file_name, byte_offset, pickup_ts, dropoff_ts, trip_distance, pickup_lon, pickup_lat FROM typed
"""

MALFORMED_TRIP_LINES_SQL = f"""
WITH {PARSED_LINES_CTE}
SELECT file_name, byte_offset,
       CASE WHEN n_fields < 7 THEN 'short' WHEN pickup_ts IS NULL THEN 'bad_pickup_ts'
            WHEN dropoff_ts IS NULL THEN 'bad_dropoff_ts' WHEN trip_distance IS NULL THEN 'bad_distance'
            ELSE 'bad_location' END AS reason,
       line
FROM parsed
WHERE n_fields < 7 OR pickup_ts IS NULL OR dropoff_ts IS NULL OR trip_distance IS NULL
   OR pickup_lon IS NULL OR pickup_lat IS NULL
"""

MEAN_DISTANCE_YEAR_REPORT_SQL = f"""
WITH {PARSED_LINES_CTE}
SELECT 'Average Distance' AS metric, avg(trip_distance::DOUBLE) AS value
FROM readable WHERE {_Y2016} AND trip_distance IS NOT NULL GROUP BY 1
"""

MEAN_DURATION_MONTH_REPORT_SQL = f"""
WITH {PARSED_LINES_CTE}
SELECT 'Average Duration' AS metric, avg(date_diff('second', pickup_ts, dropoff_ts)::DOUBLE) AS value
FROM typed WHERE {_JAN} AND dropoff_ts IS NOT NULL GROUP BY 1
"""


def _line_location_rank_sql(period: str) -> str:
    return f"""
WITH {PARSED_LINES_CTE},
counts AS (SELECT {_CELL} AS key, count(*)::BIGINT AS n FROM typed WHERE {period} AND {_LOCATED} GROUP BY 1)
SELECT key, n, (row_number() OVER (ORDER BY n, key))::INTEGER AS position FROM counts
"""


LOCATION_COUNT_REPORT_YEAR_SQL = _line_location_rank_sql(_Y2016)
LOCATION_COUNT_REPORT_MONTH_SQL = _line_location_rank_sql(_JAN)

WEEKDAY_COUNT_REPORT_MONTH_SQL = f"""
WITH {PARSED_LINES_CTE},
counts AS (SELECT upper(dayname(pickup_ts)) AS key, count(*)::BIGINT AS n FROM readable WHERE {_JAN} GROUP BY 1)
SELECT key, n, (row_number() OVER (ORDER BY n, key))::INTEGER AS position FROM counts
"""

LOCATION_COUNT_REPORTS_ALL_MONTHS_SQL = f"""
WITH {PARSED_LINES_CTE},
counts AS (
    SELECT strftime(pickup_ts, '%Y-%m') AS month, {_CELL} AS key, count(*)::BIGINT AS n
    FROM typed WHERE {_LOCATED} GROUP BY 1, 2
)
SELECT month, key, n, (row_number() OVER (PARTITION BY month ORDER BY n, key))::INTEGER AS position FROM counts
"""

WEEKDAY_COUNT_REPORTS_ALL_MONTHS_SQL = f"""
WITH {PARSED_LINES_CTE},
counts AS (
    SELECT strftime(pickup_ts, '%Y-%m') AS month, upper(dayname(pickup_ts)) AS key, count(*)::BIGINT AS n
    FROM typed GROUP BY 1, 2
)
SELECT month, key, n, (row_number() OVER (PARTITION BY month ORDER BY n, key))::INTEGER AS position FROM counts
"""

TRIP_LINE_PERIOD_MEANS_SQL = f"""
WITH {PARSED_LINES_CTE}
SELECT 'Average Distance' AS metric, strftime(pickup_ts, '%Y') AS period, count(*)::BIGINT AS n,
       avg(trip_distance::DOUBLE) AS value
FROM typed WHERE trip_distance IS NOT NULL GROUP BY 1, 2
UNION ALL
SELECT 'Average Duration', strftime(pickup_ts, '%Y-%m'), count(*)::BIGINT,
       avg(date_diff('second', pickup_ts, dropoff_ts)::DOUBLE)
FROM typed WHERE dropoff_ts IS NOT NULL GROUP BY 1, 2
"""

TRIP_FILE_SUMMARY_SQL = f"""
WITH c AS (
    SELECT file_name, byte_offset, line, string_split(line, ',') AS f,
           NOT (regexp_extract(file_name, '[^/]*$') LIKE '\\_%' ESCAPE '\\'
                OR regexp_extract(file_name, '[^/]*$') LIKE '.%') AS is_input,
           trim(line, {_BLANKS}) = '' AS is_blank
    FROM trip_lines
),
p AS (
    SELECT *, len(f) AS n_fields,
           CASE WHEN regexp_full_match(trim(f[2], {_BLANKS}), '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')
                THEN try_cast(trim(f[2], {_BLANKS}) AS TIMESTAMP) END AS pickup_ts,
           CASE WHEN regexp_full_match(trim(f[3], {_BLANKS}), '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')
                THEN try_cast(trim(f[3], {_BLANKS}) AS TIMESTAMP) END AS dropoff_ts,
           CASE WHEN regexp_full_match(trim(f[5], {_BLANKS}), '[+-]?(\\d+(\\.\\d*)?|\\.\\d+)([eE][+-]?\\d+)?')
                THEN try_cast(trim(f[5], {_BLANKS}) AS FLOAT) END AS trip_distance,
           CASE WHEN regexp_full_match(trim(f[6], {_BLANKS}), '[+-]?(\\d+(\\.\\d*)?|\\.\\d+)([eE][+-]?\\d+)?')
                THEN try_cast(trim(f[6], {_BLANKS}) AS FLOAT) END AS pickup_lon,
           CASE WHEN regexp_full_match(trim(f[7], {_BLANKS}), '[+-]?(\\d+(\\.\\d*)?|\\.\\d+)([eE][+-]?\\d+)?')
                THEN try_cast(trim(f[7], {_BLANKS}) AS FLOAT) END AS pickup_lat
    FROM c
),
s AS (
    SELECT file_name, bool_or(is_input) AS is_input, count(*)::BIGINT AS lines,
           coalesce(bool_or(byte_offset = 0 AND n_fields >= 7 AND pickup_ts IS NOT NULL), false) AS first_line_trip,
           count(*) FILTER (WHERE byte_offset <> 0)::BIGINT AS later,
           count(*) FILTER (WHERE byte_offset <> 0 AND is_blank)::BIGINT AS blank,
           count(*) FILTER (WHERE byte_offset <> 0 AND NOT is_blank AND (n_fields < 7 OR pickup_ts IS NULL
               OR dropoff_ts IS NULL OR trip_distance IS NULL OR pickup_lon IS NULL OR pickup_lat IS NULL))::BIGINT AS malformed,
           sum(octet_length(encode(line)) + 1)::BIGINT AS bytes
    FROM p GROUP BY file_name
)
SELECT file_name, is_input, lines, first_line_trip, blank, malformed, later - blank - malformed AS good, bytes FROM s
"""

DUPLICATE_TRIP_LINES_SQL = f"""
WITH {PARSED_LINES_CTE}
SELECT line, count(*)::BIGINT AS occurrences, count(DISTINCT file_name)::BIGINT AS files,
       min({{'f': file_name, 'o': byte_offset}}).f AS first_file,
       min({{'f': file_name, 'o': byte_offset}}).o AS first_offset
FROM data GROUP BY line HAVING count(*) >= 2
"""

PICKUPS_BY_LOCATION_FROM_INGESTED_SQL = LOCATION_COUNT_REPORT_YEAR_SQL
