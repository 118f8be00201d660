"""Column expressions: cleaning, strict text parsing and statistics."""

from tillscope.functions.columns import (
    MISSING_TEXT,
    dimension,
    measure,
    month_start,
    ratio,
    ratio_or_zero,
    relative_change,
    seconds_between,
)
from tillscope.functions.stats import correlation_p_value, pearson_from_moments

__all__ = [
    "MISSING_TEXT",
    "correlation_p_value",
    "dimension",
    "measure",
    "month_start",
    "pearson_from_moments",
    "ratio",
    "ratio_or_zero",
    "relative_change",
    "seconds_between",
]
