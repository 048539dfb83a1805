"""Column-level helpers: exact percentages, date rebuilding, label spelling."""

from tillroll.functions.dates import month_from_name, purchase_day
from tillroll.functions.percent import (
    change_label,
    percent,
    percent_hundredths,
    percent_label,
    percent_label_or_bare,
    percent_text,
)
from tillroll.functions.text import canonical_label, canonical_text

__all__ = [
    "canonical_label",
    "canonical_text",
    "change_label",
    "month_from_name",
    "percent",
    "percent_hundredths",
    "percent_label",
    "percent_label_or_bare",
    "percent_text",
    "purchase_day",
]
