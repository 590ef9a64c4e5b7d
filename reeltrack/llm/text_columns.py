"""Column expressions on text, with ASCII rules for white space and letter case."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

#: White space is the space and the characters from tab to carriage return.
SPACES = " \t\n\x0b\f\r"
WORD = r"[^\x20\x09-\x0D]+"


def ascii_lower(col: Column) -> Column:
    """A-Z in lower case; other letters stay as they are."""
    return F.translate(col, string.ascii_uppercase, string.ascii_lowercase)


def text_of(col: Column) -> Column:
    """The text, with null read as the empty text."""
    return F.coalesce(col, F.lit(""))


def word_count(col: Column) -> Column:
    """Number of words; null has none."""
    return F.regexp_count(text_of(col), F.lit(WORD)).cast("long")
