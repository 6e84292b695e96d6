"""Column-level helpers: text normalisation, strict dates and exact rounding."""

from leadlens.functions.dates import date_key, date_from_key, strict_date
from leadlens.functions.numeric import decimal_ratio, round_half_even, round_half_up
from leadlens.functions.text import (
    clean_campaign_id,
    clean_specialization,
    is_blank,
    normalize_source,
    strip_unicode,
)

__all__ = [
    "clean_campaign_id",
    "clean_specialization",
    "date_from_key",
    "date_key",
    "decimal_ratio",
    "is_blank",
    "normalize_source",
    "round_half_even",
    "round_half_up",
    "strict_date",
    "strip_unicode",
]
