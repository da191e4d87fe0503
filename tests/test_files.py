"""File behaviour: text reading with exact positions, header and hidden-file
rules, report writing, overlap refusal and the malformed-line policy."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tripscope.plans import raw_files, saved_reports
from tripscope.sources import reports
from tripscope.sources import check_outputs, read_count_reports, read_trip_files
from tripscope.sources.count_lines import parse_count_lines

HEADER = "vendor,pickup_time,dropoff_time,riders,distance,pickup_x,pickup_y,rate,flag,dropoff_x,dropoff_y"


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(text.encode("utf-8"))


def _expected_offsets(text):
    out, pos = [], 0
    for line in text.split("\n")[:-1]:
        out.append((pos, line))
        pos += len(line.encode("utf-8")) + 1
    return out


def test_first_lines_hidden_files_and_blanks(spark, scratch_dir):
    root = os.path.join(scratch_dir, "trips")
    good = "1,2016-01-01 08:00:00,2016-01-01 08:05:00,1,2.0,-73.99,40.75,1,N,0,0"
    _write(os.path.join(root, "a.csv"), f"{HEADER}\n{good}\n\n   \n{good}\n")
    _write(os.path.join(root, "b.csv"), f"{good}\n{good},extra,fields,here\n")
    _write(os.path.join(root, "_partial.csv"), f"{HEADER}\n{good}\n")
    _write(os.path.join(root, ".editor.csv"), f"{HEADER}\n{good}\n")
    rows = raw_files.typed_trip_rows(read_trip_files(spark, root)).collect()
    # a.csv: header dropped, blanks skipped, two trips; b.csv: first trip lost, twenty-field line kept.
    assert sorted((r.file_name, r.byte_offset) for r in rows) == sorted(
        [("a.csv", len(HEADER) + 1), ("a.csv", len(HEADER) + 1 + len(good) + 1 + 1 + 4), ("b.csv", len(good) + 1)]
    )


def test_malformed_policy(spark, scratch_dir):
    root = os.path.join(scratch_dir, "trips")
    good = "1,2016-01-01 08:00:00,2016-01-01 08:05:00,1,2.0,-73.99,40.75"
    bad_distance = "1,2016-01-01 09:00:00,2016-01-01 09:05:00,1,NA,-73.99,40.75"
    _write(os.path.join(root, "a.csv"), f"{HEADER}\n{good}\n{bad_distance}\n")
    lines = read_trip_files(spark, root)
    [mean] = raw_files.mean_distance_from_lines(lines, 2016).collect()
    assert mean.value == pytest.approx(2.0)
    # The weekday count does not read the distance, so 'fail' does not trip on it.
    assert raw_files.weekday_counts_from_lines(lines, on_malformed="fail").collect()[0].n == 2
    with pytest.raises(Exception, match="malformed trip line"):
        raw_files.mean_distance_from_lines(lines, 2016, on_malformed="fail").collect()


def test_overlapping_outputs_are_refused(tmp_path):
    with pytest.raises(ValueError):
        check_outputs(["/data/in"], ["/data/in/out"])
    with pytest.raises(ValueError):
        check_outputs(["/data/in"], ["/data"])
    with pytest.raises(ValueError):
        check_outputs(["/data/in"], ["/x/out", "/x/out/ranked"])
    check_outputs(["/data/in"], ["/data/in2", "/data/out"])


def test_count_report_round_trip(spark, scratch_dir):
    root = os.path.join(scratch_dir, "trips")
    lines = [HEADER]
    for i in range(12):
        lon, lat = ("-73.99", "40.75") if i % 3 else ("-73.96875", "40.78125")
        lines.append(f"1,2016-01-{1 + i % 7:02d} 08:00:00,2016-01-01 08:05:00,1,2.0,{lon},{lat}")
    _write(os.path.join(root, "a.csv"), "\n".join(lines) + "\n")
    out = os.path.join(scratch_dir, "reports", "pickups_by_location_2016-01")
    ranked = os.path.join(scratch_dir, "ranked", "pickups_by_location_2016-01")
    for _ in range(2):  # the second run replaces the first
        raw_files.write_location_count_report(spark, root, out, ranked, 2016, 1)
    counts = spark.read.text(out).collect()
    assert sorted(r.value for r in counts) == ["(40.7500,-73.9900)\t8", "(40.7813,-73.9688)\t4"]
    assert [r.value for r in spark.read.text(ranked).collect()] == ["4\t(40.7813,-73.9688)", "8\t(40.7500,-73.9900)"]
    saved = parse_count_lines(read_count_reports(spark, os.path.join(scratch_dir, "reports")))
    assert sorted((r.report, r.key, r.n) for r in saved.where(F.col("status") == "ok").collect()) == [
        ("pickups_by_location_2016-01", "(40.7500,-73.9900)", 8),
        ("pickups_by_location_2016-01", "(40.7813,-73.9688)", 4),
    ]
    with pytest.raises(ValueError):
        raw_files.write_location_count_report(spark, root, os.path.join(root, "out"), ranked, 2016, 1)


def test_monthly_reports_and_ranked_saved_reports(spark, scratch_dir):
    root = os.path.join(scratch_dir, "trips")
    rows = [HEADER] + [
        f"1,2016-0{1 + i % 2}-0{1 + i % 3} 08:00:00,2016-01-01 08:05:00,1,2.0,-73.99,40.75" for i in range(9)
    ]
    _write(os.path.join(root, "a.csv"), "\n".join(rows) + "\n")
    counts_root = os.path.join(scratch_dir, "by_month")
    ranked_root = os.path.join(scratch_dir, "by_month_ranked")
    raw_files.write_monthly_weekday_reports(spark, root, counts_root, ranked_root)
    assert sorted(d for d in os.listdir(counts_root) if d.startswith("month=")) == ["month=2016-01", "month=2016-02"]
    out = os.path.join(scratch_dir, "saved_ranked")
    bad = os.path.join(scratch_dir, "saved_bad")
    saved = os.path.join(scratch_dir, "saved", "pickups_by_weekday_2016-01")
    _write(os.path.join(saved, "part-r-00000"), "FRIDAY\t10\nMONDAY\t9\nnoise\n\nSUNDAY\t100\n")
    saved_reports.write_ranked_reports(spark, os.path.join(scratch_dir, "saved"), out, bad, order="text")
    folder = [d for d in os.listdir(out) if d.startswith("report=")][0]
    assert [r.value for r in spark.read.text(os.path.join(out, folder)).collect()] == [
        "10\tFRIDAY", "100\tSUNDAY", "9\tMONDAY"
    ]
    assert spark.read.parquet(bad).count() == 1


def test_mean_over_files_is_the_true_mean(spark, scratch_dir):
    root = os.path.join(scratch_dir, "trips")

    def trip(d):
        return f"1,2016-01-01 08:00:00,2016-01-01 08:05:00,1,{d},-73.99,40.75"

    _write(os.path.join(root, "a.csv"), "\n".join([HEADER, trip(1), trip(2), trip(3)]) + "\n")
    _write(os.path.join(root, "b.csv"), "\n".join([HEADER, trip(10)]) + "\n")
    _write(os.path.join(root, "c.csv"), HEADER + "\n")  # header only
    out = os.path.join(scratch_dir, "mean")
    raw_files.write_mean_distance_report(spark, root, out, 2016)
    assert [r.value for r in spark.read.text(out).collect()] == ["Average Distance\t4.0"]
    empty = os.path.join(scratch_dir, "empty")
    raw_files.write_mean_distance_report(spark, root, empty, 1999)
    assert spark.read.text(empty).count() == 0


def test_ingest_writes_typed_rows_and_quarantine(spark, scratch_dir):
    root = os.path.join(scratch_dir, "trips")
    good = "1,2016-01-01 08:00:00,2016-01-01 08:05:00,1,2.0,-73.99,40.75"
    # Made-up damaged lines: bad drop-off, repeated header, short line.
    bad_drop = "1,2016-01-01 08:00:00,2016-01-01 25:05:00,1,2.0,-73.99,40.75"
    _write(os.path.join(root, "a.csv"), "\n".join([HEADER, good, bad_drop, HEADER, "1,2"]) + "\n")
    table, quarantine = os.path.join(scratch_dir, "table"), os.path.join(scratch_dir, "quarantine")
    for _ in range(2):
        raw_files.ingest_trip_files(spark, root, table, quarantine)
    rows = spark.read.parquet(table).orderBy("byte_offset").collect()
    assert [(r.dropoff_ts is None) for r in rows] == [False, True]
    reasons = [r.reason for r in spark.read.parquet(quarantine).orderBy("byte_offset").collect()]
    assert reasons == ["bad_dropoff_ts", "bad_pickup_ts", "short"]
    with pytest.raises(ValueError):
        raw_files.ingest_trip_files(spark, root, os.path.join(root, "table"), quarantine)


def test_period_means_and_monthly_location_reports(spark, scratch_dir):
    root = os.path.join(scratch_dir, "trips")
    rows = [HEADER] + [
        f"1,2016-0{1 + i % 2}-0{1 + i % 3} 08:00:00,2016-01-01 08:05:00,1,{i}.0,-73.99,40.75" for i in range(6)
    ]
    _write(os.path.join(root, "a.csv"), "\n".join(rows) + "\n")
    means = os.path.join(scratch_dir, "means")
    raw_files.write_period_means(spark, root, means)
    got = {r.value for r in spark.read.text(os.path.join(means, "period=2016")).collect()}
    assert got == {"Average Distance\t2.5"}
    counts, ranked = os.path.join(scratch_dir, "loc"), os.path.join(scratch_dir, "loc_ranked")
    raw_files.write_monthly_location_reports(spark, root, counts, ranked)
    jan = [r.value for r in spark.read.text(os.path.join(counts, "month=2016-01")).collect()]
    assert jan == ["(40.7500,-73.9900)\t3"]


def test_overlap_guard_understands_schemes():
    with pytest.raises(ValueError):
        check_outputs(["s3://bucket/trips"], ["s3://bucket/trips/out"])
    with pytest.raises(ValueError):
        check_outputs(["file:/data/in"], ["/data/in/out"])
    check_outputs(["s3://bucket/trips"], ["s3://other/trips/out", "hdfs://nn/trips/out"])


def test_report_kind_and_period(spark):
    from tripscope.sources import report_kind_period

    names = ["reports/run-1/pickups_by_location_2016-03", "r/pickups_by_weekday_2016", "r/pickups_by_weekday_2016-1",
             "r/other_report", "pickups_by_location_2017-01/"]
    df = spark.createDataFrame([(n,) for n in names], "report string")
    kind, period = report_kind_period("report")
    got = [(r.k, r.p) for r in df.select(kind.alias("k"), period.alias("p")).collect()]
    assert got == [("location", "2016-03"), ("weekday", "2016"), (None, None), (None, None), ("location", "2017-01")]


@pytest.mark.parametrize(
    "given,output,default",
    [
        ("/data/in/*.csv", "/data/in/a.csv", "file:///"),
        ("/data/in", "hdfs://nn/data/in", "hdfs://nn"),
        ("hdfs:/data/in/x", "/data/in", "hdfs://nn/"),
        ("file:/data/{a,b}/in", "/data/a/in/out", "file:///"),
    ],
)
def test_outputs_that_a_glob_or_the_default_file_system_makes_overlap(given, output, default, monkeypatch):
    monkeypatch.setattr(reports, "default_file_system", lambda: default)
    with pytest.raises(ValueError, match="overlaps"):
        reports.check_outputs([given], [output])
    reports.check_outputs([given], ["/data/out/2016", "s3://bucket/data/in"])


def test_all_reports_in_one_run(spark, scratch_dir):
    root, out = os.path.join(scratch_dir, "trips"), os.path.join(scratch_dir, "out")
    trip = "1,2016-01-0{} 08:00:00,2016-01-01 08:05:00,1,{}.0,-73.99,40.75"
    _write(os.path.join(root, "a.csv"), "\n".join([HEADER, trip.format(1, 1), trip.format(2, 4)]) + "\n")
    for _ in range(2):
        raw_files.write_all_reports(spark, root, out)

    def read(name):
        return [r.value for r in spark.read.text(os.path.join(out, name)).collect()]

    assert read("mean_distance_year_report") == ["Average Distance\t2.5"]
    assert read("location_count_report_year/ranked") == ["2\t(40.7500,-73.9900)"]
    assert sorted(read("weekday_count_report_month/counts")) == ["FRIDAY\t1", "SATURDAY\t1"]
    with pytest.raises(ValueError):
        raw_files.write_all_reports(spark, root, os.path.join(root, "out"))
