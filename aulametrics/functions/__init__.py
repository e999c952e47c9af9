"""Column expressions shared by the operators: rounding, exact means,
Unicode trimming, labels and guarded correlation."""

from aulametrics.functions.expressions import (
    WHITESPACE,
    exact_mean,
    exact_mean_of_sums,
    exact_sums,
    month_label,
    nan_to_null,
    pearson,
    percent,
    round_half_even,
    scaled_quantiles,
    strip,
    has_variance,
)

__all__ = [
    "WHITESPACE",
    "exact_mean",
    "exact_mean_of_sums",
    "exact_sums",
    "month_label",
    "nan_to_null",
    "pearson",
    "percent",
    "round_half_even",
    "scaled_quantiles",
    "strip",
    "has_variance",
]
