"""Validation and normalisation of three-letter language codes.

There are only 26 ** 3 = 17,576 valid codes, so a table with one fixed-width row per valid code stays
small at any data volume. Broadcast joins and unpartitioned windows over codes rely on this bound.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lower, when

from langcensus.functions.columns import ColumnLike, as_column
from langcensus.functions.text import strip


def is_valid_code(text: ColumnLike) -> Column:
    """Check that the text is exactly three lowercase ASCII letters, without normalising it first."""
    return as_column(text).rlike(r"\A[a-z]{3}\z")


def normalise_entry_code(text: ColumnLike = "iso639_3") -> Column:
    """Strip whitespace from a catalogue entry's code, preserving case."""
    return strip(text)


def normalise_record_code(text: ColumnLike = "rol3") -> Column:
    """Strip and lowercase a people-group record's code, with a fast path for codes that are already valid."""
    return when(is_valid_code(text), as_column(text)).otherwise(lower(strip(text)))
