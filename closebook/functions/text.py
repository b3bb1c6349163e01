"""Normalisation of manually entered names and codes.

Most values are already clean, so the key functions check for that first as a fast path. The check is
much cheaper than normalisation, which would otherwise dominate the cost of a ledger load.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    btrim,
    col,
    concat_ws,
    initcap,
    lit,
    octet_length,
    regexp_replace,
    replace,
    sha2,
    substring,
    unhex,
    when,
)

from closebook.rules import ACCOUNT_ACRONYMS, UNASSIGNED

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    " \t\n\v\f\r\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def full_match(text: Column, pattern: str) -> Column:
    """Return whether the entire text matches the pattern. Unlike `$`, this does not ignore a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def strip(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace. Spark's `trim` removes only spaces."""
    return btrim(text, lit(WHITE_SPACE))


def title_case(text: Column) -> Column:
    """Upper-case the first letter of every run of letters and lower-case the rest: `r&d` becomes `R&D`.

    `initcap` only treats spaces as word boundaries, so a temporary `| ` marker is inserted after each
    character that is not a letter or space. A literal `|` gets its own marker and is therefore preserved.
    """
    marked_text = regexp_replace(text, r"[^\p{L} ]", "$0| ")
    return replace(initcap(marked_text), lit("| "), lit(""))


def account_key(name: Column, acronyms: Sequence[str] = ACCOUNT_ACRONYMS) -> Column:
    """Normalise an account name into the join key for the ledger, budget and chart of accounts."""
    key = title_case(strip(name))
    word_pattern = "[A-Z][a-z]*+"
    for acronym in acronyms:
        key = replace(key, lit(acronym.title()), lit(acronym))
        word_pattern = (
            f"(?:{re.escape(acronym)}|(?!{re.escape(acronym.title())}){word_pattern})"
        )
    return when(
        full_match(name, f"{word_pattern}(?:[ &,/-]++{word_pattern})*+"), name
    ).otherwise(key)


def cost_center_key(code: Column) -> Column:
    """Normalise a ledger cost center code: trim it, pad `ST-7` to `ST-07`, and map blanks to `UNASSIGNED`."""
    padded = regexp_replace(strip(code), r"\AST-([0-9])\z", "ST-0$1")
    return (
        when(full_match(code, "[A-Z]++(?:-[0-9]{2,})?"), code)
        .when(padded != "", padded)
        .otherwise(UNASSIGNED)
    )


def position_in(value: Column, choices: Sequence[str]) -> Column:
    """Return the 1-based position of `value` in `choices`, or null if not found."""
    position = array_position(lit(list(choices)), value).cast("int")
    return when(position > 0, position)


def fingerprint(columns: Sequence[str]) -> Column:
    """Compute a 16-byte hash of the column values. Length prefixes distinguish nulls from empty strings."""
    values = (col(name).cast("string") for name in columns)
    serialised = concat_ws(
        "|", *(concat_ws(":", octet_length(value), value) for value in values)
    )
    return unhex(substring(sha2(serialised, 256), 1, 32))
