"""Scalar text functions, built from Spark's own expressions.

They stay inside whole-stage code generation: no Python runs per row. Only
`composed` works on Arrow batches, as Spark has no function for Unicode forms.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# A plain decimal number as people type it: optional surrounding spaces, an
# optional minus, digits, and optionally a dot followed by digits.
DECIMAL_TEXT = r"\A *-?[0-9]+(\.[0-9]+)? *\z"

# Upper- and lower-case ASCII letters, for case folding that leaves every
# other character alone.
ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"


def to_number(text: Column) -> Column:
    """Read decimal text as a double; anything else, NULL included, is NULL.

    `'1,234.50'`, `'n/a'` and empty text are unknown, `' 90.10 '` is 90.1.
    Never raises, whatever the session's ANSI setting.
    """
    return F.when(text.rlike(DECIMAL_TEXT), F.trim(text).try_cast("double"))


def ascii_lower(text: Column) -> Column:
    """Lower-case ASCII letters only, as a case-insensitive header match needs."""
    return F.translate(text, ASCII_UPPER, ASCII_LOWER)


def strip_one_cr(text: Column) -> Column:
    """Remove one trailing carriage return, as lines of a CRLF file carry."""
    return F.regexp_replace(text, "\r\\z", "")


def pad_number(n: Column, digits: int, overflow: str = "widen") -> Column:
    """Render a whole number as decimal text of at least `digits` characters.

    Shorter numbers are padded on the left with zeros. A longer number is kept
    whole under `overflow="widen"` and cut to its first `digits` characters
    under `overflow="truncate"`, which is how a plain `lpad` behaves.
    """
    if not isinstance(digits, int) or isinstance(digits, bool) or digits < 1:
        raise ValueError(f"digits must be a positive whole number, got {digits!r}")
    text = n.cast("string")
    if overflow == "truncate":
        return F.lpad(text, digits, "0")
    if overflow == "widen":
        return F.lpad(text, F.greatest(F.lit(digits), F.length(text)), "0")
    raise ValueError(f"overflow must be 'widen' or 'truncate', got {overflow!r}")


def label(n: Column, prefix: str, digits: int, overflow: str = "widen") -> Column:
    """A constant prefix followed by the zero-padded number, no separator."""
    if prefix is None:
        raise ValueError("prefix must be text; use '' for no prefix")
    return F.concat(F.lit(prefix), pad_number(n, digits, overflow))


def loose_text(text: Column) -> Column:
    """Text for matching names as people retype them.

    Surrounding spaces are removed and inner runs of spaces collapse to one;
    the result compares under the UNICODE_CI collation, so case and Unicode
    form (composed or decomposed accents) do not count, while accents do.
    Grouping and joining on it stay inside Spark's JVM.
    """
    return F.collate(F.regexp_replace(F.trim(text), " +", " "), "UNICODE_CI")


@F.pandas_udf(StringType())
def composed(text: pd.Series) -> pd.Series:
    """Text in Unicode form NFC, in which an accent and its letter are one character."""
    return text.str.normalize("NFC")


def short_key(value: Column) -> Column:
    """A stand-in for text in grouping: long text as its SHA-256, so that free
    text isn't shuffled. Digests are longer than any text kept as it is."""
    return F.when(F.octet_length(value) > 32, F.sha2(value, 256)).otherwise(value)


def trimmed(text: Column) -> Column:
    """Text without surrounding spaces; NULL if nothing is left."""
    return F.nullif(F.trim(text), F.lit(""))


def without_leading_zeros(text: Column) -> Column:
    """Trimmed text from its first character that isn't `0`; NULL if nothing is left."""
    return F.nullif(F.regexp_replace(F.trim(text), r"\A0+", ""), F.lit(""))
