"""Exact money arithmetic and rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(38,9)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_divide(numerator: str | Column, denominator: str | Column) -> Column:
    """Division that yields NULL on a zero or NULL divisor."""
    return F.try_divide(_col(numerator), _col(denominator))


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """A fraction as double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def convert_to_usd(amount: str | Column, units_per_usd: str | Column) -> Column:
    """`amount / rate` rounded half away from zero to 9 places; NULL on a 0 or missing rate.

    Spark sizes a decimal quotient from its operand types. With the amount as
    decimal(29,9) and the rate as decimal(38,9) the quotient is typed
    decimal(38,9) directly, so it is rounded once, exactly; a decimal(38,9)
    amount would leave only 6 places.
    """
    return F.try_divide(_col(amount).cast("decimal(29,9)"), _col(units_per_usd).cast(MONEY))


def round_half_away(c: str | Column, places: int) -> Column:
    """Round half away from zero (Spark `round` is HALF_UP, not banker's)."""
    return F.round(_col(c), places)


def percent(numerator: str | Column, denominator: str | Column, places: int | None = 1) -> Column:
    """`numerator * 100 / denominator` as double, optionally rounded; NULL on 0."""
    value = F.try_divide(_col(numerator).cast("decimal(38,9)") * F.lit(100),
                         _col(denominator).cast("decimal(38,9)"))
    if places is None:
        return value.cast("double")
    return F.round(value, places).cast("double")
