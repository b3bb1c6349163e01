"""Dates and accounting periods. Periods are `yyyy-MM` strings, so they sort chronologically."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    expr,
    find_in_set,
    floor,
    format_string,
    lit,
    lower,
    lpad,
    substring,
    substring_index,
    when,
)

from closebook.functions.text import full_match, strip
from closebook.rules import POSTING_DATE_FORMATS

MONTH_NAMES = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)

# Two-digit years at or above the pivot map to the 1900s, as in POSIX.
_CENTURY_PIVOT = "69"

_MONTH_NAME_PATTERN = f"(?i:{'|'.join(MONTH_NAMES)})"

# Regex for each date format field.
_FIELD_PATTERNS = {
    "yyyy": "(?!0000)[0-9]{4}",
    "yy": "[0-9]{2}",
    "MMM": _MONTH_NAME_PATTERN,
    "MM": "[0-9]{2}",
    "M": "[0-9]{1,2}",
    "dd": "[0-9]{2}",
    "d": "[0-9]{1,2}",
}
_ISO_FORMAT = "yyyy-M-d"
_TIMESTAMP_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"


def _month_from_name(name: Column) -> Column:
    return find_in_set(lower(name), lit(",".join(MONTH_NAMES).lower())).cast("string")


def _year_from_two_digits(year: Column) -> Column:
    return concat(when(year >= _CENTURY_PIVOT, "19").otherwise("20"), year)


def _normalise_date_string(text: Column, date_format: str) -> Column:
    """Reorder the date fields into ISO order. Return null if the text does not match `date_format`."""
    format_match = re.fullmatch(r"(\w+)(\W)(\w+)\2(\w+)", date_format)
    fields = format_match.group(1, 3, 4) if format_match else ()
    if sorted(field[0] for field in fields if field in _FIELD_PATTERNS) != [
        "M",
        "d",
        "y",
    ]:
        raise ValueError(
            f"{date_format!r} is not a day, a month and a year with one kind of separator"
        )
    separator = format_match[2]
    is_well_formed = full_match(
        text, re.escape(separator).join(_FIELD_PATTERNS[field] for field in fields)
    )
    if date_format == _ISO_FORMAT:
        return when(is_well_formed, text)
    middle = substring_index(substring_index(text, separator, 2), separator, -1)
    tokens = (
        substring_index(text, separator, 1),
        middle,
        substring_index(text, separator, -1),
    )
    parsers = {"MMM": _month_from_name, "yy": _year_from_two_digits}
    parts = {
        field[0]: parsers[field](token) if field in parsers else token
        for field, token in zip(fields, tokens)
    }
    return when(is_well_formed, concat_ws("-", parts["y"], parts["M"], parts["d"]))


def parse_date(text: Column, formats: Sequence[str] = POSTING_DATE_FORMATS) -> Column:
    """Parse trimmed text with the first matching format. Return null if none matches or the date is invalid.

    Reordering the fields and casting is twice as fast as `try_to_date`, which also throws a JVM exception
    internally on every failed parse. Trimming is tried last because few dates need it.
    """
    candidates = (
        _normalise_date_string(value, date_format)
        for value in (text, strip(text))
        for date_format in formats
    )
    return coalesce(*candidates).try_cast("date")


def parse_timestamp(text: Column) -> Column:
    """Parse `yyyy-MM-dd HH:mm:ss` text as `timestamp_ntz`. Return null for any other input."""
    return when(full_match(text, _TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def date_to_period(date: Column) -> Column:
    """Return the period containing the date."""
    return substring(date.cast("string"), 1, 7)


def period_from_label(label: Column) -> Column:
    """Parse a budget column label such as `Oct-26` or `oct_26` as a period. Return null for other labels."""
    year = _year_from_two_digits(substring(label, 5, 2))
    month = _month_from_name(substring(label, 1, 3))
    return when(
        full_match(label, _MONTH_NAME_PATTERN + "[-_][0-9]{2}"),
        concat_ws("-", year, lpad(month, 2, "0")),
    )


def is_period(text: Column) -> Column:
    """Return whether the text is a valid `yyyy-MM` period."""
    return full_match(text, "[0-9]{4}-(?:0[1-9]|1[0-2])")


def in_year(period: Column, year: int) -> Column:
    """Return whether the period is in `year`, using a predicate that supports partition pruning."""
    return period.startswith(f"{year:04d}")


def month_number(period: Column) -> Column:
    """Convert a period to months since year 0, so consecutive periods differ by 1. Return null if invalid."""
    year = substring(period, 1, 4).try_cast("int")
    month = substring(period, 6, 2).try_cast("int")
    return when(is_period(period), year * 12 + month - 1)


def month_bit(period_col: str) -> Column:
    """Return the month's bit flag, with January as bit 0. Aggregate with `bit_or` for a year's month bitmask."""
    return expr(f"shiftleft(1, int(substring(`{period_col}`, 6, 2)) - 1)")


def period_from_month_number(number: Column) -> Column:
    """Convert a `month_number` value back to a period."""
    return when(
        number.isNotNull(),
        format_string("%04d-%02d", floor(number / 12), number % 12 + 1),
    )


def shift_period(period: Column, months: Column | int) -> Column:
    """Shift the period forward by `months`."""
    return period_from_month_number(month_number(period) + months)


def year_of(period: str) -> int:
    """Validate a period string and return its year."""
    if not re.fullmatch("[0-9]{4}-(0[1-9]|1[0-2])", period):
        raise ValueError(f"a period is written yyyy-MM, not {period!r}")
    return int(period[:4])


def periods_of_year(year: int) -> list[str]:
    """Return the twelve periods of the year."""
    return [f"{year:04d}-{month:02d}" for month in range(1, 13)]


def subtract_months(period: str, months: int) -> str:
    """Subtract `months` from a period string."""
    year, month = divmod(year_of(period) * 12 + int(period[5:]) - 1 - months, 12)
    return f"{year:04d}-{month + 1:02d}"
