"""Column-level functions: each returns a Spark ``Column`` built from built-ins."""

from postingkit.functions.dates import months_before, parse_iso_date, parse_utc_timestamp
from postingkit.functions.numbers import mean_half_up, midpoint, pearson, round_half_up
from postingkit.functions.text import (
    collapse_spaces,
    keyword_label,
    mentions_any,
    ordinal,
    snake_case,
    snake_case_column,
)

__all__ = [
    "collapse_spaces",
    "keyword_label",
    "mean_half_up",
    "mentions_any",
    "midpoint",
    "months_before",
    "ordinal",
    "parse_iso_date",
    "parse_utc_timestamp",
    "pearson",
    "round_half_up",
    "snake_case",
    "snake_case_column",
]
