"""Parsing of the text fields of the activity feed.

The feed delivers every field as text. A date is valid only when written exactly
``yyyy-MM-dd`` and naming a real calendar day. A count is valid when, after removing every
comma (thousands separators) and surrounding white space, it is empty (a missing value) or
only ASCII digits whose value fits a 64-bit integer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ``\z`` is the very end of the text; ``$`` would also match before a final line break.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
SURROUNDING_SPACE_PATTERN = r"^\s+|\s+$"
# White space removed around counts: space, tab, line feed, carriage return, form feed and
# vertical tab.
WHITESPACE = " \t\n\r\f\u000b"
DIGITS = "0123456789"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_date(c: Column | str) -> Column:
    """The date named by ``c`` when it is exactly ``yyyy-MM-dd`` and a real day, else null."""
    text = _col(c)
    # The exact shape is checked first; the cast then rejects impossible days (2023-02-30)
    # without the cost of a pattern-based parser. Year 0000 is not a calendar year.
    return F.when(text.rlike(ISO_DATE_PATTERN) & ~text.startswith("0000"), text.try_cast("date"))


def count_text(c: Column | str) -> Column:
    """Count text with every comma and the surrounding white space removed."""
    return F.btrim(F.translate(_col(c), ",", ""), F.lit(WHITESPACE))


def only_digits(text: Column) -> Column:
    """True for non-empty text of ASCII digits only (checked without a regular expression)."""
    return (F.length(text) > 0) & (F.length(F.translate(text, DIGITS, "")) == 0)


def valid_count(c: Column | str) -> Column:
    """True when the count text is null, empty, or digits that fit a bigint."""
    text = count_text(c)
    return text.isNull() | (text == "") | (only_digits(text) & text.try_cast("bigint").isNotNull())


def parse_count(c: Column | str) -> Column:
    """The count as a bigint; null for a missing, blank or malformed value."""
    text = count_text(c)
    return F.when(only_digits(text), text.try_cast("bigint"))
