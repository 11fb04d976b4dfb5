"""Column-level building blocks shared by every operator."""

from tarmac.functions.dates import floor_time, iso_date, iso_weekday, utc_text, utc_timestamp, weekday_name
from tarmac.functions.labels import (
    band,
    block_label,
    code_label,
    date_label,
    delay_category,
    dep_hour,
    hour_label,
    normalize_airline,
    risk_level,
    route,
    season,
)
from tarmac.functions.numbers import (
    exact_sum,
    finite_int,
    finite_or_null,
    full_sum,
    merged_sum,
    parse_decimal,
    round_mean,
    round_ratio,
    round_share,
    text_to_double,
    text_to_int,
    total,
)

__all__ = [
    "band", "block_label", "code_label", "date_label", "delay_category", "dep_hour", "exact_sum", "finite_int",
    "finite_or_null", "floor_time", "full_sum", "hour_label", "iso_date", "iso_weekday", "merged_sum", "normalize_airline",
    "parse_decimal", "risk_level", "round_mean", "round_ratio", "round_share", "route", "season", "text_to_double",
    "text_to_int", "total", "utc_text", "utc_timestamp", "weekday_name",
]
