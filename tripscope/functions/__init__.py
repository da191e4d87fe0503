"""Column expressions shared by the analyses."""

from tripscope.functions.calendar import (
    WEEKDAYS,
    clock_seconds,
    elapsed_seconds,
    floor_seconds_between,
    in_period,
    month_label,
    period_bounds,
    seconds_of_day,
    weekday_name,
    year_label,
)
from tripscope.functions.location import (
    both_zero,
    has_location,
    in_coordinate_range,
    location_cell,
    one_zero,
)
from tripscope.functions.parsing import (
    count_line_tokens,
    parse_count,
    parse_decimal_float,
    parse_wallclock,
    split_fields,
    strip_blanks,
)

__all__ = [
    "WEEKDAYS",
    "both_zero",
    "clock_seconds",
    "count_line_tokens",
    "elapsed_seconds",
    "floor_seconds_between",
    "has_location",
    "in_coordinate_range",
    "in_period",
    "location_cell",
    "month_label",
    "one_zero",
    "parse_count",
    "parse_decimal_float",
    "parse_wallclock",
    "period_bounds",
    "seconds_of_day",
    "split_fields",
    "strip_blanks",
    "weekday_name",
    "year_label",
]
