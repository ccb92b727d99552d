"""Column-level functions used by the cleaning, report and stream jobs."""

from farelake.functions.columns import (
    duration_minutes,
    flag,
    iso_date,
    is_epoch_list,
    minutes_between,
    money,
    month_of,
    parse_int_field,
    parse_offset_timestamp,
    round_money,
    utc_day,
    utc_text,
    whole_number,
    window_label,
)

__all__ = [
    "duration_minutes",
    "flag",
    "iso_date",
    "is_epoch_list",
    "minutes_between",
    "money",
    "month_of",
    "parse_int_field",
    "parse_offset_timestamp",
    "round_money",
    "utc_day",
    "utc_text",
    "whole_number",
    "window_label",
]
