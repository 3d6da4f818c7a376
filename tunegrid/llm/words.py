"""Word splitting shared by the operators that compare words natively.

A word is a run of ASCII letters, ASCII digits and any non-ASCII characters;
A-Z is lower-cased first, other letters keep their case.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Characters that separate words (once A-Z is lower-cased).
SEPARATOR = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only. Pure ASCII texts take the much faster built-in ``lower``."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def word_array(text: Column) -> Column:
    """The words of ``text`` in order; NULL text has none."""
    return F.array_remove(
        F.split(ascii_lower(F.coalesce(text, F.lit(""))), SEPARATOR + "+"), "")


def text_key(text: Column) -> Column:
    """Tells apart texts that were given the same document id."""
    return F.xxhash64(F.coalesce(text, F.lit("")))
