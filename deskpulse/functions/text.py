"""Text helpers: person names, missing-value markers and redaction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# The values a spreadsheet reader treats as missing (pandas' defaults),
# compared exactly and untrimmed.
MISSING_MARKERS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_name(first, last, sur) -> Column:
    """Name parts joined by single spaces, skipping NULLs but not empty
    strings; a missing person gives ''."""
    return F.concat_ws(" ", _col(first), _col(last), _col(sur))


def null_if_marker(c, markers=MISSING_MARKERS) -> Column:
    """NULL where the value equals a missing marker, else the value."""
    return F.when(~_col(c).isin(*markers), _col(c))


def null_markers(df: DataFrame, columns=None, markers=MISSING_MARKERS) -> DataFrame:
    """Replace missing markers by NULL in the given (default: all string)
    columns."""
    if columns is None:
        columns = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    return df.withColumns({c: null_if_marker(c, markers) for c in columns})
