"""Column-level functions: parsing, recoding and text helpers built from Spark expressions."""

from precinctflow.functions.dates import (
    day_name,
    hour_of_day,
    parse_date_any,
    parse_date_lenient,
    weekday_monday0,
)
from precinctflow.functions.recode import (
    bucketize,
    clamp_domain,
    collapse,
    fill_from_ranges,
    nullify_tokens,
    range_label,
    recode,
    recode_strict,
)
from precinctflow.functions.text import (
    first_segment,
    looks_missing,
    title_case_words,
    to_int,
    to_number,
    valid_time_text,
)

__all__ = [
    "bucketize",
    "clamp_domain",
    "collapse",
    "day_name",
    "fill_from_ranges",
    "first_segment",
    "hour_of_day",
    "looks_missing",
    "nullify_tokens",
    "parse_date_any",
    "parse_date_lenient",
    "range_label",
    "recode",
    "recode_strict",
    "title_case_words",
    "to_int",
    "to_number",
    "valid_time_text",
    "weekday_monday0",
]
