"""Exact arithmetic for money and reported durations, with no floating-point operations."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def integer_divide(numerator: Column, denominator: Column | int) -> Column:
    """Return the integer quotient, truncated toward zero."""
    return F.call_function("div", numerator, F.lit(denominator))


def ratio(
    numerator: Column,
    denominator: Column | int,
    precision: int,
    scale: int,
    times: int = 1,
) -> Column:
    """Return ``times * numerator / denominator`` rounded half away from zero, or null if the denominator is 0.

    Decimal division rounds its own result, which can push a value just below the midpoint onto it. Truncating
    the quotient to ``scale + 1`` decimal places avoids this double rounding.
    """
    scale_factor = 10 ** (scale + 1)
    scaled = numerator.cast("decimal(26,2)") * (times * scale_factor)
    divisor = F.lit(denominator).cast("decimal(19,0)")
    quotient = F.try_divide(scaled - F.try_mod(scaled, divisor), divisor).cast(
        "decimal(30,0)"
    )
    return (quotient * (Decimal(1) / scale_factor)).cast(
        f"decimal({precision},{scale})"
    )


def percent(
    numerator: str, denominator: Column | str, precision: int, scale: int
) -> Column:
    return ratio(
        F.col(numerator),
        F.col(denominator) if isinstance(denominator, str) else denominator,
        precision,
        scale,
        times=100,
    )


def minutes(seconds: str) -> Column:
    return ratio(F.col(seconds), 60, 14, 2)


def hours(seconds: str) -> Column:
    return ratio(F.col(seconds), 3600, 14, 2)


def to_cents(amount: Column) -> Column:
    return (amount * 100).cast("bigint")


def from_cents(cents: Column) -> Column:
    return (cents * Decimal("0.01")).cast("decimal(10,2)")
