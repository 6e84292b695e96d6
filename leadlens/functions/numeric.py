"""Ratios and the two rounding rules used by the reports.

SQL-style reports round exact decimals half away from zero.  The gains
tables and scores follow numpy's float rounding: half to even on
``x * 10^d`` rounded with ``rint``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_up(c: Column | str, places: int) -> Column:
    """Round half away from zero.  Exact on DecimalType input."""
    return F.round(_col(c), places)


def round_half_even(c: Column | str, places: int) -> Column:
    """Float rounding half to even, as numpy does it: rint(x * 10^d) / 10^d."""
    scale = float(10**places)
    return F.rint(_col(c).cast("double") * scale) / scale


def decimal_ratio(
    num: Column | str,
    den: Column | str,
    places: int,
    num_type: str = "decimal(20,2)",
    den_type: str = "decimal(20,2)",
) -> Column:
    """Exact decimal quotient rounded half away from zero, returned as double.

    Both sides are first cast to narrow decimal types so that Spark keeps
    enough fractional digits in the quotient; the result is NULL when the
    denominator is 0 or either side is NULL.
    """
    q = F.try_divide(_col(num).cast(num_type), _col(den).cast(den_type))
    return F.round(q, places).cast("double")
