"""Column expressions shared by the operators: date windows and row predicates."""

from topline.functions.dates import (
    days_back,
    in_lookback,
    in_windows,
    utc_date,
    window_bounds,
    window_dates,
    window_id,
)
from topline.functions.predicates import (
    is_mobile,
    is_qualifying_segment,
    key_has_null,
    line_key,
)

__all__ = [
    "days_back",
    "in_lookback",
    "in_windows",
    "utc_date",
    "window_bounds",
    "window_dates",
    "window_id",
    "is_mobile",
    "is_qualifying_segment",
    "key_has_null",
    "line_key",
]
