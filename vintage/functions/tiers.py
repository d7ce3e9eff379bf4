"""Spend tiers of accounts by average monthly pay."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tier labels in ascending order of spend, and the default upper bounds of the first two
# (an average below 1000 is small, below 4000 medium, anything else large).
TIERS = ("small", "medium", "large")
DEFAULT_TIER_BOUNDS = (1000, 4000)


def size_tier(
    total: Column | str,
    months: Column | str,
    bounds: tuple[float, float] = DEFAULT_TIER_BOUNDS,
    labels: tuple[str, str, str] = TIERS,
) -> Column:
    """Tier from a lifetime total and a count of distinct payment months.

    The average is ``total / months``; bounds are strict upper limits. The comparison is made
    as ``total < bound * months`` so that it is exact for decimals, with no rounded quotient.
    A NULL average (NULL total, or no months) falls through to the last label.
    """
    total = F.col(total) if isinstance(total, str) else total
    months = F.col(months) if isinstance(months, str) else months
    low, mid = bounds
    has_avg = total.isNotNull() & (months > 0)
    return (
        F.when(has_avg & (total < F.lit(low) * months), F.lit(labels[0]))
        .when(has_avg & (total < F.lit(mid) * months), F.lit(labels[1]))
        .otherwise(F.lit(labels[2]))
    )
