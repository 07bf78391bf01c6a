"""Words of a text as SQL expressions: runs of digits, letters and characters beyond ASCII."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

_BETWEEN_WORDS = "[\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+"


def lower_ascii(text: Column) -> Column:
    """The text with A-Z in lower case and every other character unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def split_words(text: Column) -> Column:
    """The words of a text in order; none for a NULL text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), _BETWEEN_WORDS), "")
