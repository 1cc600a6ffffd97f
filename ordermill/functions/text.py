"""Column expressions for the free-text fields written by the ordering and courier apps.

Both apps spell "nothing here" three ways: SQL NULL, the empty string and the
four-letter text ``null``.  Everything else is data, even when it looks like a
mistake (``'NULL'``, ``' '``), so the tests below are exact and never trim or
re-case.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The spellings of "no value" used by the source apps, compared exactly.
NO_VALUE_TEXTS = ("", "null")

# Separator of the topping id lists, matched literally (it holds no regex metacharacter).
LIST_SEPARATOR = ", "

# \z is the very end of the text; $ would also match before a final newline.
DIGITS = r"^[0-9]+\z"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_no_value(c: Column | str) -> Column:
    """True when the text is NULL, '' or 'null'; never NULL itself."""
    c = col_of(c)
    return c.isNull() | c.isin(*NO_VALUE_TEXTS)


def nullify_no_value(c: Column | str) -> Column:
    """The text itself, or NULL when it is one of the no-value spellings."""
    c = col_of(c)
    return F.when(~is_no_value(c), c)


def list_tokens(c: Column | str) -> Column:
    """Tokens of an id list split on exactly ', '; an empty array for the no-value spellings.

    Splitting '' would give [''], so the sentinels are caught before the split.
    """
    c = col_of(c)
    return F.when(is_no_value(c), F.array().cast("array<string>")).otherwise(
        F.split(c, LIST_SEPARATOR, -1)
    )


def is_digits(c: Column | str) -> Column:
    """True when the text is one or more ASCII digits and nothing else."""
    return col_of(c).rlike(DIGITS)


def token_id(c: Column | str) -> Column:
    """The token as an int when it is ASCII digits only, else NULL (overflow gives NULL too)."""
    c = col_of(c)
    return F.when(is_digits(c), c.try_cast("int"))


def list_ids(c: Column | str) -> Column:
    """Array of the digit-only tokens of a list as ints, in list order, repeats kept."""
    toks = list_tokens(c)
    return F.transform(F.filter(toks, lambda t: t.rlike(DIGITS)), lambda t: t.try_cast("int"))
