"""Lenient date parsing for release dates as the listing sends them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Year-month-day with a four-digit year and one- or two-digit month and day.
DATE_SHAPE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"


def lenient_date(text: Column) -> Column:
    """The date the text names, or null.

    The text is not trimmed. It must have the shape above and name a real calendar
    day: ``2024-1-5`` is read, while ``''``, ``2024``, ``2024-02-30`` and free text
    become null instead of failing the job under ANSI mode.
    """
    return F.try_to_date(F.when(text.rlike(DATE_SHAPE), text), "yyyy-M-d")


def is_valid_date_text(text: Column) -> Column:
    """True when :func:`lenient_date` reads a date from the text."""
    return lenient_date(text).isNotNull()
