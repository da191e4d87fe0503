"""Column expressions: cells, weekdays, durations and strict parsing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tripscope.functions import (
    clock_seconds,
    count_line_tokens,
    elapsed_seconds,
    has_location,
    location_cell,
    parse_count,
    parse_decimal_float,
    parse_wallclock,
    weekday_name,
)


def test_cell_rounds_the_widened_float(spark):
    df = spark.createDataFrame(
        [(40.78125, -73.96875), (40.75015, -73.98015), (-0.00001, 0.0), (-0.0, -0.0), (None, 1.0)],
        "lat float, lon float",
    )
    got = [r.c for r in df.select(location_cell("lat", "lon").alias("c")).collect()]
    assert got == ["(40.7813,-73.9688)", "(40.7501,-73.9801)", "(-0.0000,0.0000)", "(-0.0000,-0.0000)", None]


def test_location_filter_treats_negative_zero_as_zero(spark):
    df = spark.createDataFrame(
        [(0.0, 0.0), (-0.0, -0.0), (0.0, -73.0), (None, -73.0), (40.0, -73.0)], "lat float, lon float"
    )
    got = [r.ok for r in df.select(has_location("lat", "lon").alias("ok")).collect()]
    assert got == [False, False, True, False, True]


def test_weekday_and_durations_ignore_the_session_zone(spark):
    # A daylight-saving morning in the session zone: wall-clock values must not move.
    df = spark.createDataFrame(
        [(dt.datetime(2016, 3, 13, 1, 50), dt.datetime(2016, 3, 13, 3, 10)),
         (dt.datetime(2016, 1, 31, 23, 50), dt.datetime(2016, 2, 1, 0, 10))],
        "a timestamp_ntz, b timestamp_ntz",
    )
    rows = df.select(
        weekday_name("a").alias("w"), elapsed_seconds("a", "b").alias("e"), clock_seconds("a", "b").alias("c")
    ).collect()
    assert [(r.w, r.e, r.c) for r in rows] == [("SUNDAY", 4800, 4800), ("SUNDAY", 1200, -85200)]
    for r in rows:
        assert (r.e - r.c) % 86400 == 0


def test_wallclock_parsing_is_strict(spark):
    texts = ["2016-01-01 00:00:00", "2016-02-30 00:00:00", "2016-01-01 25:00:00", "2016", "2016-01-01T00:00:00",
             "01/01/2016 00:00:00", ""]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.p for r in df.select(parse_wallclock("t").alias("p")).collect()]
    assert got == [dt.datetime(2016, 1, 1), None, None, None, None, None, None]


def test_decimal_parsing(spark):
    texts = ["1.5", "-2", ".5", "1e3", "", "NA", "1.2.3", "0x10", "NaN", " 1"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.p for r in df.select(parse_decimal_float("t").alias("p")).collect()]
    assert got == [1.5, -2.0, 0.5, 1000.0, None, None, None, None, None, None]


def test_count_line_tokens_and_counts(spark):
    # Made-up saved report lines, clean and damaged.
    lines = ["(1,2)\t5", "  FRIDAY \t 12 ", "A\t1e3", "A\tn/a", "A\t12x", "A\t-7", "A\t99999999999999999999", "", "A"]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    rows = df.select(count_line_tokens("line").alias("t")).select(
        "t", F.when(F.size("t") == 2, parse_count(F.get(F.col("t"), 1))).alias("n")
    ).collect()
    assert [list(r.t) for r in rows][:2] == [["(1,2)", "5"], ["FRIDAY", "12"]]
    assert [r.n for r in rows] == [5, 12, None, None, None, -7, None, None, None]


def _expected_cell_number(value: float, digits: int) -> str:
    from decimal import ROUND_HALF_UP, Decimal

    d = Decimal(repr(value)).quantize(Decimal(1).scaleb(-digits), rounding=ROUND_HALF_UP)
    text = f"{d:.{digits}f}"
    if value < 0 or (value == 0 and repr(value).startswith("-")):
        if not text.startswith("-"):
            text = "-" + text
    return text


def test_cell_text_matches_decimal_rounding(spark):
    import random

    import numpy as np

    rnd = random.Random(29)
    values = [float(np.float32(rnd.uniform(lo, hi))) for lo, hi in ((40, 41), (-75, -73), (-1, 1), (-200, 200))
              for _ in range(400)]
    # exact binary ties at the fifth decimal and tiny negative values
    values += [k / 32 for k in range(-3200, 3200, 7)] + [-0.00001, -0.00004, -0.00005, -0.0, 0.0]
    values = [float(np.float32(v)) for v in values]
    df = spark.createDataFrame([(v,) for v in values], "v float")
    for digits in (4, 2):
        got = [r.c for r in df.select(location_cell("v", "v", digits).alias("c")).collect()]
        for v, cell in zip(values, got):
            num = _expected_cell_number(v, digits)
            assert cell == f"({num},{num})", v


def test_common_cells_and_months_need_no_pattern(spark):
    """Made-up points and times: the texts equal those of a format pattern, which is left to rare values."""
    from pyspark.sql import functions as F

    from tripscope.functions.calendar import month_label

    points = spark.range(20_000).selectExpr(
        "CAST((id - 10000) / 32.0 / pow(2, id % 7) AS FLOAT) AS a", "CAST((rand(3) - 0.5) * 360 AS FLOAT) AS b", "(rand(5) - 0.5) * 3000 AS c"
    )
    rare = "SELECT FLOAT(v) a, FLOAT(v) b, DOUBLE(v) c FROM VALUES ('NaN'), ('-Infinity'), ('-0.0'), ('1e20'), ('-1e-30'), ('999.99999'), (NULL) AS t(v)"
    points = points.union(spark.sql(rare))
    for lat, lon in (("a", "b"), ("b", "a"), ("b", "c")):
        for digits in (0, 1, 4, 8):
            pattern = F.when(F.col(lat).isNotNull() & F.col(lon).isNotNull(), F.format_string(f"(%.{digits}f,%.{digits}f)", lat, lon))
            assert points.where(~location_cell(lat, lon, digits).eqNullSafe(pattern)).count() == 0
    times = spark.sql("SELECT TIMESTAMP_NTZ '0001-01-31 00:00:00' + make_ym_interval(id * 7, 3) AS t FROM range(20000)")
    assert times.where(month_label("t") != F.format_string("%04d-%02d", F.year("t"), F.month("t"))).count() == 0
