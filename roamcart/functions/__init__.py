"""Column-level helpers: text cleaning, timestamps, exact money arithmetic."""

from roamcart.functions.numeric import (
    convert_to_usd,
    percent,
    ratio,
    round_half_away,
    safe_divide,
)
from roamcart.functions.text import (
    is_unlimited_package,
    normalize_category,
    normalize_code,
    null_if_sentinel,
    package_data_gigabytes,
    package_validity_days,
    snake_case_label,
    surrogate_key,
    utrim,
)
from roamcart.functions.time import (
    calendar_day_diff,
    instant_literal,
    month_start,
    parse_utc_timestamp,
    to_instant,
    trailing_window_value,
)

__all__ = [
    "calendar_day_diff",
    "convert_to_usd",
    "instant_literal",
    "is_unlimited_package",
    "month_start",
    "normalize_category",
    "normalize_code",
    "null_if_sentinel",
    "package_data_gigabytes",
    "package_validity_days",
    "parse_utc_timestamp",
    "percent",
    "ratio",
    "round_half_away",
    "safe_divide",
    "snake_case_label",
    "surrogate_key",
    "to_instant",
    "trailing_window_value",
    "utrim",
]
