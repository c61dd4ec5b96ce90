"""Column expressions: dates, ISO weeks, leaf categories, percent changes, rounding."""

from pricelens.functions.columns import (
    FALL,
    RISE,
    UNCHANGED,
    direction,
    exact_mean,
    format_date,
    iso_week_label,
    leaf_category,
    month_ordinal,
    nan_to_null,
    parse_day_first,
    pct_change,
    prior_year_label,
    round_exact,
    round_scaled,
    snapshot_date,
    strip_unicode,
    utc_date,
    week_start,
)

__all__ = [
    "FALL", "RISE", "UNCHANGED", "direction", "iso_week_label", "leaf_category",
    "month_ordinal", "nan_to_null", "parse_day_first", "pct_change", "prior_year_label",
    "round_exact", "round_scaled", "snapshot_date", "strip_unicode", "utc_date", "week_start", "exact_mean",
    "format_date",
]
