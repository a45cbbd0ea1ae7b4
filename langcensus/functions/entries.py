"""Column expressions for a catalogue entry's status and country list."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    coalesce,
    col,
    split,
    transform,
    trim,
)

from langcensus.functions.text import null_if_empty

NOT_ENDANGERED = "not endangered"
EXTINCT = "extinct"
LIVING_ENDANGERED = ("threatened", "moribund", "shifting", "nearly extinct")

# Column name -> status counted in the country reports.
STATUS_COLUMNS = {
    status.replace(" ", "_"): status
    for status in (NOT_ENDANGERED, *LIVING_ENDANGERED, EXTINCT)
}


def has_status(status: str) -> Column:
    return col("status") == status


def is_endangered() -> Column:
    """True for any status but ``not endangered``, unknown ones included; null without a status."""
    return col("status") != NOT_ENDANGERED


def split_countries() -> Column:
    """Split the country list on commas without trimming; return null if the list is null or empty."""
    return split(null_if_empty("countries"), ",")


def distinct_countries() -> Column:
    """Return an entry's distinct, non-empty countries with spaces trimmed; the array is never null."""
    countries = transform(
        coalesce(split_countries(), array()), lambda country: trim(country)
    )
    return array_distinct(array_remove(countries, ""))
