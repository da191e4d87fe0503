"""Raw trip lines: which lines are data, how they split, which are malformed.

Input is a DataFrame ``(file_name, byte_offset, line)`` -- one row per line of
a comma-separated trip file, as read by ``read_trip_files`` or kept in a
line table.  The rules:

* a file is input unless its name (after the last '/') starts with ``_`` or
  ``.``;
* the line at byte offset 0 of every file is dropped whatever it holds (the
  header, or a trip if the file has none);
* lines that are empty or white space only are skipped;
* every other line is a data line, repeats included.  It is split at every
  comma, with no quoting, and fields lose surrounding white space;
* field 1 is the pickup time and field 2 the drop-off time (exactly
  ``yyyy-MM-dd HH:mm:ss``, a real calendar time); fields 4, 5 and 6 are the
  distance, pickup longitude and pickup latitude (decimal numbers read as
  32-bit floats).  Other fields are ignored, so twenty-field lines and long
  trailing notes are fine.

A data line is *malformed* with the first failing check of: ``short`` (fewer
than 7 fields), ``bad_pickup_ts``, ``bad_dropoff_ts``, ``bad_distance``,
``bad_location``.  The typed rows keep every data line with at least 7 fields
and a readable pickup time; other unreadable fields become null.  Reports that
read only a line's first fields may ask for fewer (``min_fields``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.functions.parsing import (
    parse_decimal_float,
    parse_wallclock,
    split_fields,
    strip_blanks,
)
from tripscope.sources.text_files import read_text_lines, scan_text_lines

# Reasons a data line is malformed, in the order they are checked.
MALFORMED_REASONS = ("short", "bad_pickup_ts", "bad_dropoff_ts", "bad_distance", "bad_location")

# Columns each typed field depends on, for checking only what an analysis uses.
_NEEDS = {
    "pickup_ts": ("short", "bad_pickup_ts"),
    "dropoff_ts": ("bad_dropoff_ts",),
    "trip_distance": ("bad_distance",),
    "pickup_lon": ("bad_location",),
    "pickup_lat": ("bad_location",),
}

TYPED_COLUMNS = ("file_name", "byte_offset", "pickup_ts", "dropoff_ts", "trip_distance", "pickup_lon", "pickup_lat")


def read_trip_files(spark: SparkSession, path: str, cached: list[DataFrame] | None = None) -> DataFrame:
    """``(file_name, byte_offset, line)`` for every line of the trip files under
    ``path``; file names are relative to ``path``.  ``cached`` receives the
    small cached offset table, to release when the result is no longer used."""
    return read_text_lines(spark, path, cached=cached).select("file_name", "byte_offset", "line")


def scan_trip_files(spark: SparkSession, path: str) -> DataFrame:
    """As ``read_trip_files``, but from a single pass over the text: offsets
    tell a file's first line from the others and are close, not exact."""
    return scan_text_lines(spark, path)


def is_input_file(file_name: Column | str = "file_name") -> Column:
    """The file's own name does not start with ``_`` or ``.``."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    base = F.substring_index(c, "/", -1)
    return ~(base.startswith("_") | base.startswith("."))


def is_blank(line: Column | str = "line") -> Column:
    c = F.col(line) if isinstance(line, str) else line
    return strip_blanks(c) == ""


# Fields read from a data line: 0 to 6.  Splitting stops after them.
_READ_FIELDS = 7


def _with_fields(lines: DataFrame) -> DataFrame:
    """Add ``_fields``, the split line.  Filters cannot be pushed through the
    generator, so the line is split once, not again in every condition."""
    return lines.select("*", F.explode(F.array(split_fields("line", keep=_READ_FIELDS))).alias("_fields"))


def _parsed(fields: Column) -> dict[str, Column]:
    def field(i: int) -> Column:
        return strip_blanks(F.get(fields, i))

    return {
        "n_fields": F.size(fields),
        "pickup_ts": parse_wallclock(field(1)),
        "dropoff_ts": parse_wallclock(field(2)),
        "trip_distance": parse_decimal_float(field(4)),
        "pickup_lon": parse_decimal_float(field(5)),
        "pickup_lat": parse_decimal_float(field(6)),
    }


def classify_trip_lines(lines: DataFrame) -> DataFrame:
    """Every line with its role and parse.

    Adds ``is_input``, ``is_first`` (byte offset 0), ``is_blank``,
    ``is_data`` (input file, not first, not blank), the parsed fields, and
    ``reason`` (null when the line passes every check; computed for all
    lines, data or not).
    """
    p = _parsed(F.col("_fields"))
    out = _with_fields(lines).withColumns(
        {
            "is_input": is_input_file("file_name"),
            "is_first": F.col("byte_offset") == 0,
            "is_blank": is_blank("line"),
            "n_fields": p["n_fields"],
            "pickup_ts": p["pickup_ts"],
            "dropoff_ts": p["dropoff_ts"],
            "trip_distance": p["trip_distance"],
            "pickup_lon": p["pickup_lon"],
            "pickup_lat": p["pickup_lat"],
        }
    ).drop("_fields")
    return out.withColumn("reason", _first_failure(MALFORMED_REASONS)).withColumn(
        "is_data", F.col("is_input") & ~F.col("is_first") & ~F.col("is_blank")
    )


def data_lines(lines: DataFrame) -> DataFrame:
    """Data lines only, classified (see ``classify_trip_lines``)."""
    return (
        lines.where(is_input_file("file_name") & (F.col("byte_offset") != 0) & ~is_blank("line"))
        .transform(classify_trip_lines)
    )


def typed_trip_rows(lines: DataFrame) -> DataFrame:
    """Typed rows: one per data line with at least 7 fields and a readable
    pickup time; unreadable drop-off, distance or coordinates are null."""
    return (
        data_lines(lines)
        .where((F.col("n_fields") >= 7) & F.col("pickup_ts").isNotNull())
        .select(*TYPED_COLUMNS)
    )


def usable_rows(
    lines: DataFrame, needs: Sequence[str], on_malformed: str = "drop", min_fields: int = _READ_FIELDS
) -> DataFrame:
    """Typed rows an analysis can use.

    ``needs`` names the typed columns the analysis reads, and ``min_fields``
    says how many fields a line must have.  Under
    ``on_malformed='drop'`` a line counts only if those columns are readable.
    Under ``'fail'`` the job raises on the first data line that is malformed in
    a check the analysis depends on; checks of unused columns are not run.
    """
    if on_malformed not in ("drop", "fail"):
        raise ValueError("on_malformed must be 'drop' or 'fail'")
    rows = data_lines(lines)
    if on_malformed == "drop":
        cond = (F.col("n_fields") >= min_fields) & F.col("pickup_ts").isNotNull()
        for col in needs:
            cond = cond & F.col(col).isNotNull()
        return rows.where(cond).select(*TYPED_COLUMNS)
    # 'fail': the values the analysis reads carry the check themselves, so it
    # runs wherever they are used and no filter can drop a bad line first.
    relevant = {"short", "bad_pickup_ts"}
    for col in needs:
        relevant.update(_NEEDS.get(col, ()))
    bad = _first_failure(sorted(relevant, key=MALFORMED_REASONS.index), min_fields)
    msg = F.concat(
        F.lit("malformed trip line "), F.col("file_name"), F.lit(" @"), F.col("byte_offset").cast("string"),
        F.lit(": "), bad,
    )
    guarded = {c: F.when(bad.isNotNull(), F.raise_error(msg)).otherwise(F.col(c)) for c in ("pickup_ts", *needs)}
    return rows.withColumns(guarded).select(*TYPED_COLUMNS)


def _first_failure(reasons: Sequence[str], min_fields: int = _READ_FIELDS) -> Column:
    """The first of ``reasons`` (in the given order) whose check fails on a
    parsed line, or null."""
    checks = {
        "short": F.col("n_fields") < min_fields,
        "bad_pickup_ts": F.col("pickup_ts").isNull(),
        "bad_dropoff_ts": F.col("dropoff_ts").isNull(),
        "bad_distance": F.col("trip_distance").isNull(),
        "bad_location": F.col("pickup_lon").isNull() | F.col("pickup_lat").isNull(),
    }
    expr = None
    for r in reasons:
        expr = F.when(checks[r], F.lit(r)) if expr is None else expr.when(checks[r], F.lit(r))
    return expr
