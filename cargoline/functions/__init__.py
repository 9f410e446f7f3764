"""Column expressions and small DataFrame helpers shared by the operators."""

from cargoline.functions.columns import (
    flag,
    normalize_space,
    parse_minute_timestamp,
    pct,
    round_half_even,
    round_half_up,
    trim_space,
    year_month,
)
from cargoline.functions.frames import (
    cumulative_counts,
    dense_sorted_ids,
    join_null_safe,
    mark_near,
    number_runs,
)

__all__ = [
    "cumulative_counts",
    "dense_sorted_ids",
    "flag",
    "join_null_safe",
    "mark_near",
    "normalize_space",
    "number_runs",
    "parse_minute_timestamp",
    "pct",
    "round_half_even",
    "round_half_up",
    "trim_space",
    "year_month",
]
