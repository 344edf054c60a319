"""Percentages as the dashboard shows them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def percentage(part: Column | str, whole: Column | str) -> Column:
    """``part / whole * 100`` as doubles, divided first; 0.0 when whole is 0."""
    p = (F.col(part) if isinstance(part, str) else part).cast("double")
    w = (F.col(whole) if isinstance(whole, str) else whole).cast("double")
    return F.coalesce(F.try_divide(p, w) * F.lit(100.0), F.lit(0.0))


def two_decimals(x: Column | str) -> Column:
    """Two-decimal text of a double, rounding half up from its shortest decimal form.

    The JVM formatter starts from the shortest digits that identify the
    double, so 0.075 gives ``0.08``.
    """
    c = F.col(x) if isinstance(x, str) else x
    return F.format_string("%.2f", c)
