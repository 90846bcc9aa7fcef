"""Column expressions: parameter lookup, strict casting and parameter column naming."""

from eventwide.functions.params import (
    bag_keys,
    cast_fails,
    extract_param,
    matching_entries,
    param_column,
    sent_slots,
    snake_case,
    snake_case_col,
    strict_cast,
)

__all__ = [
    "bag_keys",
    "cast_fails",
    "extract_param",
    "matching_entries",
    "param_column",
    "sent_slots",
    "snake_case",
    "snake_case_col",
    "strict_cast",
]
