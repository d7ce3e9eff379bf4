"""Exact money arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_money(c: Column | str, scale: int = 2) -> Column:
    """Round an exact decimal to ``scale`` places, half away from zero, as decimal(38, scale).

    Sums are kept as decimals so results do not depend on partition order; rounding happens
    once, on the final figure.
    """
    return F.round(F.col(c) if isinstance(c, str) else c, scale).cast(f"decimal(38,{scale})")


def average_monthly_pay(total: Column | str, months: Column | str) -> Column:
    """Lifetime total over the number of distinct payment months, as a double.

    NULL when the total is NULL or there are no months (no division by zero).
    """
    total = F.col(total) if isinstance(total, str) else total
    months = F.col(months) if isinstance(months, str) else months
    return F.try_divide(total.cast("double"), months.cast("double"))
