"""Text cleaning expressions.

All helpers return JVM-side Column expressions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode white space (spaces, tabs, newlines, no-break
# spaces).  Spark's own trim only removes ASCII spaces.
_EDGE_SPACE = r"(?U)^\s+|\s+$"

UNMAPPED_CAMPAIGN = "(unmapped)"
NO_CAMPAIGN = "(none)"
UNSPECIFIED = "Unspecified"
# Specialization placeholders the web form sends instead of a real value.
SPECIALIZATION_PLACEHOLDERS = ("", "nan", "Select")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_unicode(c: Column | str) -> Column:
    """Remove surrounding Unicode white space; NULL stays NULL."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def normalize_source(c: Column | str) -> Column:
    """Normalise a raw utm_source for lookup: strip, then lower-case.

    Nothing else is folded, so full-width letters stay distinct.
    """
    return F.lower(strip_unicode(c))


def clean_campaign_id(c: Column | str) -> Column:
    """Strip a campaign id; NULL or blank becomes '(unmapped)'.

    Case and the '(none)' marker of unpaid traffic are kept.
    """
    stripped = strip_unicode(c)
    return F.when(stripped.isNull() | (stripped == ""), F.lit(UNMAPPED_CAMPAIGN)).otherwise(stripped)


def is_blank(c: Column | str) -> Column:
    """True when the value is NULL or only white space."""
    stripped = strip_unicode(c)
    return stripped.isNull() | (stripped == "")


def clean_specialization(c: Column | str) -> Column:
    """Strip a specialization; NULL and form placeholders become 'Unspecified'.

    The comparison is case-sensitive, so 'select' is kept as a value.
    """
    stripped = strip_unicode(c)
    return F.when(
        stripped.isNull() | stripped.isin(*SPECIALIZATION_PLACEHOLDERS), F.lit(UNSPECIFIED)
    ).otherwise(stripped)
