"""Column expressions used across the jobs."""

from martwright.functions.dates import days_since, iso_week, month_start, utc_date, utc_midnight_after
from martwright.functions.labels import label_if_below, label_threshold
from martwright.functions.numeric import (
    MISSING_MARKERS, bround0, exact_mean_half_away, exact_sum, measure_is_valid, parse_measure,
    round_ratio_half_away, share_half_away)
from martwright.functions.text import (
    CITY_SUFFIX_TOKENS, fold, is_ascii_digits, race_group, starts_with_either_case, strip_accents,
    strip_suffixes, trim_token)

__all__ = [
    "CITY_SUFFIX_TOKENS", "MISSING_MARKERS", "bround0", "days_since", "exact_mean_half_away",
    "exact_sum", "fold", "is_ascii_digits", "iso_week", "label_if_below", "label_threshold",
    "measure_is_valid", "month_start", "parse_measure", "race_group", "round_ratio_half_away",
    "share_half_away", "starts_with_either_case", "strip_accents", "strip_suffixes", "trim_token",
    "utc_date", "utc_midnight_after",
]
