"""Column-level helpers. All are built from ``pyspark.sql.functions`` so they stay in codegen."""

from finlytics.functions.money import exact_sum, mean_half_up, round_half_up, sum_half_up
from finlytics.functions.rules import band, canonical_label, first_match, safe_ratio
from finlytics.functions.timecols import (
    parse_day_first,
    utc_date,
    utc_hour,
    utc_hour_start,
    utc_month_text,
)
from finlytics.functions.geo import haversine_km

__all__ = [
    "band",
    "canonical_label",
    "exact_sum",
    "first_match",
    "haversine_km",
    "mean_half_up",
    "parse_day_first",
    "round_half_up",
    "safe_ratio",
    "sum_half_up",
    "utc_date",
    "utc_hour",
    "utc_hour_start",
    "utc_month_text",
]
