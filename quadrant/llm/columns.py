"""Column expressions that the text operators share."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: What separates words that consist of digits, a-z and non-ASCII characters.
WORD_BREAK = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case; all other characters stay."""
    return F.translate(text, UPPER, UPPER.lower())


def plain_words(text: Column) -> Column:
    """The lower-case words of ``text`` as an array, empty for null."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), WORD_BREAK), "")
