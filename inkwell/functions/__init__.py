"""Column expressions used across the library."""

from inkwell.functions.columns import (
    FALSE_WORDS, TRUE_WORDS, bands, clamp, clean_text, col, date_key, floor_zero, floor_zero_long,
    lower_eq, magnitude, month_start, null_outside, parse_iso_date, pct, percent_to_fraction,
    positive_or_null, quarter_label, ratio_or_zero, round_half_up, safe_div, title_case, to_flag,
    to_number, year_quarter,
)

__all__ = [
    "FALSE_WORDS", "TRUE_WORDS", "bands", "clamp", "clean_text", "col", "date_key", "floor_zero",
    "floor_zero_long", "lower_eq", "magnitude", "month_start", "null_outside", "parse_iso_date",
    "pct", "percent_to_fraction", "positive_or_null", "quarter_label", "ratio_or_zero",
    "round_half_up", "safe_div", "title_case", "to_flag", "to_number", "year_quarter",
]
