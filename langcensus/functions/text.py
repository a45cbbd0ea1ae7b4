"""String cleaning and splitting expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    btrim,
    coalesce,
    concat_ws,
    lit,
    lower,
    nullif,
    split,
    substring_index,
    transform,
    when,
)

from langcensus.functions.columns import ColumnLike, as_column

# The characters str.strip removes: Unicode whitespace plus the separator controls U+001C to U+001F.
WHITE_SPACE = "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0" + "".join(
    map(chr, [0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])
)


def strip(text: ColumnLike) -> Column:
    """Remove leading and trailing Unicode whitespace. SQL's ``trim`` only removes spaces."""
    return btrim(text, lit(WHITE_SPACE))


def null_if_empty(text: ColumnLike) -> Column:
    """Replace an empty string with null."""
    return nullif(text, lit(""))


def empty_if_null(text: ColumnLike) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def normalise_name(name: ColumnLike) -> Column:
    """Strip and lowercase a name for matching across sources; blank names become null."""
    return lower(null_if_empty(strip(name)))


def lines_to_list(text: ColumnLike) -> Column:
    """Join the stripped, non-blank lines with commas, preserving order and duplicates."""
    lines = transform(split(text, "\n"), lambda line: strip(line))
    return concat_ws(",", array_remove(lines, ""))


def last_segment(text: ColumnLike) -> Column:
    """Return the text after the last ``/`` of a path or URI, or the whole string if it has no ``/``."""
    return substring_index(text, "/", -1)


def resolved_label(label: ColumnLike) -> Column:
    """Return the label, or null if it is empty or a raw URI that the graph service could not resolve."""
    label = as_column(label)
    return when((label != "") & ~label.startswith("http"), label)
