"""Readers and writers."""

from tripscope.sources.tables import read_table
from tripscope.sources.trip_lines import (
    MALFORMED_REASONS,
    classify_trip_lines,
    data_lines,
    is_input_file,
    read_trip_files,
    typed_trip_rows,
    usable_rows,
)
from tripscope.sources.count_lines import parse_count_lines, read_count_reports, report_kind_period
from tripscope.sources.reports import check_outputs, write_pairs, write_count_report

__all__ = [
    "MALFORMED_REASONS",
    "check_outputs",
    "classify_trip_lines",
    "data_lines",
    "is_input_file",
    "parse_count_lines",
    "read_count_reports",
    "read_table",
    "read_trip_files",
    "report_kind_period",
    "typed_trip_rows",
    "usable_rows",
    "write_count_report",
    "write_pairs",
]
