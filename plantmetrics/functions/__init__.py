"""Reusable column expressions (rounding, shares, health score, bands)."""

from plantmetrics.functions.expressions import (
    availability_pct,
    band_higher_better,
    band_higher_worse,
    count_when,
    distinct_sorted_with_null,
    health_score,
    is_exactly,
    round_half_away,
    safe_ratio,
    share_pct,
    state_count_columns,
    state_total,
    unit_scrap_rate,
)

__all__ = [
    "availability_pct",
    "band_higher_better",
    "band_higher_worse",
    "count_when",
    "distinct_sorted_with_null",
    "health_score",
    "is_exactly",
    "round_half_away",
    "safe_ratio",
    "share_pct",
    "state_count_columns",
    "state_total",
    "unit_scrap_rate",
]
