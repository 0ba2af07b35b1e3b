"""Column-expression helpers: percent change, exact rounding, sentiment, labels, matching."""

from tickerlake.functions.expressions import (
    coin_name,
    coin_symbol,
    contains_pattern,
    nan_to_zero,
    pct_change,
    round_half_up,
    sentiment_label,
    sentiment_score,
)

__all__ = [
    "coin_name",
    "coin_symbol",
    "contains_pattern",
    "nan_to_zero",
    "pct_change",
    "round_half_up",
    "sentiment_label",
    "sentiment_score",
]
