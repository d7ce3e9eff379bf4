"""Calendar-month helpers.

All month values are ``DateType`` first-of-month dates. ``trunc`` is used rather than
``date_trunc`` so that date and ``timestamp_ntz`` inputs never pass through a session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(c: Column | str) -> Column:
    """First day of the month of a date or timestamp."""
    return F.trunc(F.to_date(c), "month")


def months_since(later: Column | str, earlier: Column | str) -> Column:
    """Whole months between two month starts (years * 12 + months), as a long.

    Both arguments are first-of-month dates, so ``months_between`` is an exact integer.
    """
    return F.months_between(later, earlier).cast("long")


def month_label(c: Column | str) -> Column:
    """Format a date as ``yyyy-MM`` (capital MM: lower-case ``mm`` means minutes)."""
    return F.date_format(c, "yyyy-MM")


def parse_month(c: Column | str) -> Column:
    """Parse ``yyyy-MM`` text to the first day of that month (NULL when it does not parse)."""
    return F.try_to_date(F.col(c) if isinstance(c, str) else c, "yyyy-MM")


def age_parts(later: Column | str, earlier: Column | str) -> tuple[Column, Column]:
    """Years and months of the calendar interval between two month starts.

    Both parts carry the interval's sign (years are truncated toward zero), so
    ``years * 12 + months`` is :func:`months_since`.
    """
    m = months_since(later, earlier)
    years = F.when(m >= 0, F.floor(m / 12)).otherwise(F.ceil(m / 12)).cast("long")
    return years, m - years * 12
