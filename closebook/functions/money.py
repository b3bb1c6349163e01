"""Exact arithmetic on monetary amounts. Rounding is half to even and is applied to exact values only."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    concat,
    format_number,
    lit,
    replace,
    try_divide,
    try_mod,
    when,
)

from closebook.functions.text import full_match, strip
from closebook.schemas import MONEY, MONEY_TOTAL

MILLION = 1_000_000


def parse_amount(text: Column) -> Column:
    """Parse a plain or comma-grouped amount as `MONEY`. Invalid input yields null so it can be reported."""
    digits = replace(strip(text), lit(","), lit(""))
    plain_integer = when(
        full_match(text, "-?[0-9]{1,18}"), text.cast("bigint").cast(MONEY)
    )
    return plain_integer.when(
        full_match(digits, r"[+-]?[0-9]{1,18}(?:\.[0-9]{1,2})?"), digits.cast(MONEY)
    )


def coalesce_zero(amount: Column | str) -> Column:
    """Replace null with 0 and cast to `MONEY_TOTAL`."""
    return coalesce(amount, lit(0)).cast(MONEY_TOTAL)


def total(amount: Column | str, condition: Column | None = None) -> Column:
    """Sum `amount` over the rows matching `condition`. Nulls are ignored and an empty sum is 0."""
    value = col(amount) if isinstance(amount, str) else amount
    return coalesce_zero(F.sum(value if condition is None else when(condition, value)))


def percent(part: Column, whole: Column) -> Column:
    """Return `part` as an unrounded percentage of the signed `whole`, or null if `whole` is 0."""
    return try_divide((part * 100).cast("double"), whole.cast("double")) + 0.0


def divide_truncated(numerator: Column, denominator: Column) -> Column:
    """Divide two decimals exactly and truncate toward zero. Return null if the denominator is 0."""
    return try_divide(numerator - try_mod(numerator, denominator), denominator).cast(
        "decimal(32,0)"
    )


def prorate(units: Column, part: Column, whole: Column) -> tuple[Column, Column]:
    """Return the quotient, truncated toward zero, and remainder of `units * part / whole` for integer `units`.

    The product can overflow the 38-digit decimal precision limit, so this uses two-step long division.
    """
    base = lit(10**12)
    high = divide_truncated(units, base) * part
    low = (high % whole) * base + (units % base) * part
    return (
        divide_truncated(high, whole) * base + divide_truncated(low, whole),
        low % whole,
    )


def divide_half_even(numerator: Column, denominator: Column, decimals: int) -> Column:
    """Divide two decimals exactly and round half to even. Return null if the denominator is 0.

    Spark limits the scale of a decimal quotient, which can turn a near tie into a tie. The exact
    remainder determines the rounding direction instead.
    """
    scaled = numerator * 10**decimals
    quotient = divide_truncated(scaled, denominator)
    midpoint_diff = F.abs(try_mod(scaled, denominator)) * 2 - F.abs(denominator)
    sign = when((numerator < 0) == (denominator < 0), 1).otherwise(-1)
    increment = when(
        (midpoint_diff > 0) | ((midpoint_diff == 0) & (quotient % 2 != 0)), sign
    ).otherwise(0)
    return ((quotient + increment) * lit(Decimal(1).scaleb(-decimals))).cast(
        f"decimal(38,{decimals})"
    )


def rounded_percent(part: Column, whole: Column) -> Column:
    """Return `part` as a percentage of `whole`, rounded to one decimal place."""
    return divide_half_even(part * 100, whole, 1)


def whole_millions(amount: Column) -> Column:
    """Convert the amount to millions, rounded to an integer."""
    return (bround(amount, -6) / MILLION).cast("bigint")


def _sign_prefix(is_negative: Column, show_plus: bool) -> Column:
    return when(is_negative, "-").otherwise("+" if show_plus else "")


def format_millions(amount: Column, show_plus: bool = False) -> Column:
    """Format as whole millions, e.g. `12,340`. The sign comes from the unrounded amount, so `-0` is possible."""
    return concat(
        _sign_prefix(amount < 0, show_plus),
        format_number(F.abs(whole_millions(amount)), 0),
    )


def format_percent(part: Column, whole: Column, show_plus: bool = False) -> Column:
    """Format a percentage, e.g. `51.0%`, signed like `format_millions`. Return null if `whole` is 0."""
    digits = F.abs(rounded_percent(part, whole)).cast("string")
    return concat(_sign_prefix(percent(part, whole) < 0, show_plus), digits, lit("%"))
