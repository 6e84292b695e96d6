"""Strict date parsing and yyyyMMdd integer date keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_date(c: Column | str) -> Column:
    """Parse strict yyyy-MM-dd text naming a real day; anything else is NULL."""
    c = _col(c)
    return F.when(c.rlike(_ISO_DAY), F.try_to_date(c, "yyyy-MM-dd"))


def date_key(d: Column | str) -> Column:
    """yyyyMMdd integer of a date column; NULL stays NULL."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def date_from_key(k: Column | str) -> Column:
    """Inverse of date_key."""
    k = _col(k)
    return F.make_date((k / 10000).cast("int"), ((k / 100).cast("int") % 100), (k % 100))
