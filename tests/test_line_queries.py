"""Raw trip-line and saved-report analyses against their DuckDB statements."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows
from tripscope.plans import raw_files, saved_reports

CASES = [
    (raw_files, "ingest_trip_lines", "ingest_trip_lines"),
    (raw_files, "malformed_trip_lines", "malformed_trip_lines"),
    (raw_files, "mean_distance_year_report", "mean_distance_year_report"),
    (raw_files, "mean_duration_month_report", "mean_duration_month_report"),
    (raw_files, "location_count_report_year", "location_count_report_year"),
    (raw_files, "location_count_report_month", "location_count_report_month"),
    (raw_files, "weekday_count_report_month", "weekday_count_report_month"),
    (raw_files, "location_count_reports_all_months", "location_count_reports_all_months"),
    (raw_files, "weekday_count_reports_all_months", "weekday_count_reports_all_months"),
    (raw_files, "trip_line_period_means", "trip_line_period_means"),
    (raw_files, "pickups_by_location_from_ingested", "pickups_by_location_from_ingested"),
    (raw_files, "trip_file_summary", "trip_file_summary"),
    (raw_files, "duplicate_trip_lines", "duplicate_trip_lines"),
    (saved_reports, "parse_saved_count_lines", "parse_count_lines"),
    (saved_reports, "rank_saved_counts", "rank_saved_counts"),
    (saved_reports, "rank_saved_counts_text_order", "rank_saved_counts_text_order"),
    (saved_reports, "merge_saved_counts", "merge_saved_counts"),
    (saved_reports, "busiest_key_per_saved_report", "busiest_key_per_saved_report"),
    (saved_reports, "saved_count_report_summary", "saved_count_report_summary"),
]


@pytest.mark.parametrize("module,func,sql_name", CASES, ids=[c[2] for c in CASES])
def test_matches_duckdb_statement(spark, table_set, module, func, sql_name):
    folder, duck = table_set
    query = getattr(module, func)
    sql = getattr(module, sql_name.upper() + "_SQL")
    assert_same_rows(query(spark, folder), duck, sql)


def test_all_reports_equal_the_single_ones(spark, table_set):
    folder, _ = table_set
    rows = raw_files.all_trip_reports(spark, folder).collect()
    for name in ("location_count_report_year", "location_count_report_month", "weekday_count_report_month"):
        alone = getattr(raw_files, name)(spark, folder).collect()
        assert sorted((r.key, r.n, r.position) for r in rows if r.report == name) == sorted(map(tuple, alone))
    for name in ("mean_distance_year_report", "mean_duration_month_report"):
        alone = getattr(raw_files, name)(spark, folder).collect()
        got = [r for r in rows if r.report == name]
        assert [r.key for r in got] == [r.metric for r in alone]
        assert [r.value for r in got] == pytest.approx([r.value for r in alone]) and not any(r.position for r in got)


def test_a_report_splits_each_line_once(spark, small_dir):
    for query in (raw_files.location_count_report_year, raw_files.mean_distance_year_report, raw_files.trip_line_period_means):
        plan = query(spark, small_dir)._jdf.queryExecution().sparkPlan().toString()
        scans = plan.count("FileScan parquet")
        assert plan.count("split(line") == scans


def test_period_means_scan_the_lines_once(spark, small_dir):
    for query in (raw_files.trip_line_period_means, raw_files.mean_distance_year_report):
        plan = query(spark, small_dir)._jdf.queryExecution().sparkPlan().toString()
        assert plan.count("FileScan parquet") == 1


# Made up for the test: lines of 2, 4, 5, 6 and 7 fields, all readable as far as they go.
SHORT_LINES = [
    "1,2016-01-01 08:00:00",
    "1,2016-01-01 08:00:00,2016-01-01 08:10:00,1",
    "1,2016-01-01 08:00:00,2016-01-01 08:10:00,1,2.0",
    "1,2016-01-01 08:00:00,2016-01-01 08:10:00,1,4.0,-73.99",
    "1,2016-01-01 08:00:00,2016-01-01 08:20:00,1,9.0,-73.99,40.75",
]


def test_every_report_asks_for_the_fields_it_reads(spark):
    rows = [("a.csv", 100 * i, line) for i, line in enumerate(["header", *SHORT_LINES])]
    lines = spark.createDataFrame(rows, "file_name string, byte_offset long, line string")
    for on_malformed in ("drop", "fail"):
        [weekday] = raw_files.weekday_counts_from_lines(lines, on_malformed=on_malformed).collect()
        assert (weekday.key, weekday.n) == ("FRIDAY", 5)
    assert raw_files.mean_distance_from_lines(lines).first().value == 5.0
    assert raw_files.mean_distance_from_lines(lines.where("byte_offset >= 300"), on_malformed="fail").first().value == 5.0
    with pytest.raises(Exception, match="short"):
        raw_files.mean_distance_from_lines(lines, on_malformed="fail").collect()
    assert raw_files.mean_duration_from_lines(lines).first().value == 1200.0
    assert raw_files.location_counts_from_lines(lines).first().n == 1
    assert raw_files.monthly_weekday_counts_from_lines(lines).first().n == 1
    together = {r.report: (r.n, r.value) for r in raw_files.all_reports_from_lines(lines).collect()}
    assert together["weekday_count_report_month"] == (5, None)
    assert together["mean_distance_year_report"] == (3, 5.0)
    assert together["mean_duration_month_report"] == (1, 1200.0)
