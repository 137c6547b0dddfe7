"""Column expressions shared by the operators."""

from marketlens.functions.dates import (
    calendar_month,
    calendar_year,
    days_between,
    in_years,
    month_label,
    month_label_of,
    parse_time,
)
from marketlens.functions.geo import grid_cell_size, haversine_km
from marketlens.functions.numeric import round2, safe_divide
from marketlens.functions.text import ascii_fold, marker_label, stop_words, tokenize
from marketlens.functions.types import strict_cast

__all__ = [
    "ascii_fold",
    "calendar_month",
    "calendar_year",
    "days_between",
    "grid_cell_size",
    "haversine_km",
    "in_years",
    "marker_label",
    "month_label",
    "month_label_of",
    "parse_time",
    "round2",
    "safe_divide",
    "stop_words",
    "strict_cast",
    "tokenize",
]
