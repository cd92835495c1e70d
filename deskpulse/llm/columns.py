"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def words(text: str) -> Column:
    """The words of a text column: runs of characters other than space and
    \\t \\n \\v \\f \\r. Splitting at single spaces needs no regular expression."""
    plain = F.regexp_replace(F.btrim(text, F.lit(" \t\n\x0b\x0c\r")), r"[\t-\r]|  +", " ")
    return F.array_remove(F.split(plain, " "), "")
