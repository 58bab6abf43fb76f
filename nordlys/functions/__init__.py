"""Column expressions shared by the jobs. All are built-in Spark functions,
so they stay inside whole-stage code generation."""

from nordlys.functions.scalars import (
    clean_double,
    clean_int,
    clean_long,
    count_where,
    day_at_offset,
    format_hour_at_offset,
    local_date_of_iso,
    local_wall_time_of_iso,
    month_date,
    parse_timestamp,
    percent_to_fraction,
    quarter_start,
    safe_ratio,
    split_unit_label,
    top_coded_age,
    utc_text,
    year_start,
)

__all__ = [
    "clean_double", "clean_int", "clean_long", "count_where", "day_at_offset",
    "format_hour_at_offset", "local_date_of_iso", "local_wall_time_of_iso",
    "month_date", "parse_timestamp", "percent_to_fraction", "quarter_start", "safe_ratio", "split_unit_label", "top_coded_age", "utc_text",
    "year_start",
]
