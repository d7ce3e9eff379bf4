"""Column expressions shared by the operators."""

from vintage.functions.dates import age_parts, month_label, month_start, months_since, parse_month
from vintage.functions.money import average_monthly_pay, round_money
from vintage.functions.stats import (
    adf_critical_value,
    adf_p_value,
    adf_significance,
    confidence_band,
    exp_transform,
    normal_cdf,
    positive_log,
)
from vintage.functions.tiers import DEFAULT_TIER_BOUNDS, TIERS, size_tier

__all__ = [
    "DEFAULT_TIER_BOUNDS",
    "TIERS",
    "adf_critical_value",
    "adf_p_value",
    "adf_significance",
    "age_parts",
    "average_monthly_pay",
    "confidence_band",
    "exp_transform",
    "month_label",
    "month_start",
    "months_since",
    "normal_cdf",
    "parse_month",
    "positive_log",
    "round_money",
    "size_tier",
]
