"""Parse and format figures in Vietnamese text, with `.` as thousands separator and `,` as decimal separator."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    exists,
    flatten,
    format_number,
    lit,
    regexp_extract_all,
    regexp_replace,
    transform,
    translate,
)

from closebook.rules import QUOTE_TOLERANCE

# Digits that are not figures, masked in this order: store codes, dates ("tháng" means month), years.
NON_FIGURE_PATTERNS = (
    r"(?U)\b(ST|HQ)-[0-9]{1,3}\b",
    r"(?iU)\b[0-9]{1,2}/[0-9]{4}\b|\btháng\s+[0-9]{1,2}\b",
    r"(?U)\b(19|20)[0-9]{2}\b",
)
# Matches a figure. Only the ASCII hyphen counts as a sign, and ungrouped digits match three at a time.
FIGURE_PATTERN = r"-?[0-9]{1,3}(?:\.[0-9]{3})*(?:,[0-9]+)?%?"


def mask_text(text: Column, patterns: Sequence[str] = NON_FIGURE_PATTERNS) -> Column:
    """Replace every match of the patterns with a space."""
    for pattern in patterns:
        text = regexp_replace(text, pattern, " ")
    return text


def extract_figure_tokens(masked_text: Column, pattern: str = FIGURE_PATTERN) -> Column:
    """Extract raw figure tokens from masked text, in order. Null text yields an empty array."""
    return regexp_extract_all(coalesce(masked_text, lit("")), lit(pattern), 0)


def figure_value(token: Column) -> Column:
    """Parse a figure token as a double. Adding zero normalises negative zero."""
    return translate(token, ",.%", ".").cast("double") + 0.0


def quoted_figures(text: Column) -> Column:
    """Extract the values of all figures in the text, preserving order and duplicates."""
    return transform(extract_figure_tokens(mask_text(text)), figure_value)


def is_within_tolerance(
    value: Column, allowed_values: Column, tolerance: float = QUOTE_TOLERANCE
) -> Column:
    """Return whether `value` is within tolerance of any allowed value; false for a null array."""
    return coalesce(
        exists(allowed_values, lambda candidate: F.abs(value - candidate) <= tolerance),
        lit(False),
    )


def with_absolute_values(values: Column) -> Column:
    """Add absolute values to the array and deduplicate, since commentary often omits the sign of a decrease."""
    signed_and_absolute = flatten(
        transform(values, lambda value: array(value + 0.0, F.abs(value)))
    )
    return array_distinct(signed_and_absolute)


def format_figure(value: Column, decimals: int = 0) -> Column:
    """Format a value so that `quoted_figures` can parse it, e.g. `-12.340` or `43,9`."""
    return translate(format_number(value, decimals), ",.", ".,")
