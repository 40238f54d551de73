"""Column expressions: parsing, flags, rounding and formatting, all built-in Spark functions."""

from pestgrid.functions.timeparse import (
    FORMAT_12H,
    FORMAT_DATE_ONLY,
    parse_date,
    parse_timestamp,
    parse_timestamp_12h,
    parse_timestamp_date_only,
    utc_date,
    utc_month,
    utc_year,
)
from pestgrid.functions.columns import (
    cell_index,
    coerce_number,
    flag_contains,
    format_count,
    is_number,
    round_coordinate,
    usable_coordinates,
)

__all__ = [
    "FORMAT_12H", "FORMAT_DATE_ONLY", "parse_date", "parse_timestamp", "parse_timestamp_12h",
    "parse_timestamp_date_only", "utc_date", "utc_month", "utc_year", "cell_index",
    "coerce_number", "flag_contains", "format_count", "is_number", "round_coordinate",
    "usable_coordinates",
]
