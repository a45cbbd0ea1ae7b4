"""Column expressions for parsing ``/``-separated relative paths."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_repeat,
    call_function,
    lit,
    octet_length,
    replace,
    split,
    transform,
    try_element_at,
)

from langcensus.functions.columns import ColumnLike, as_column


def folder_name(path: ColumnLike) -> Column:
    """Return the name of a file's parent folder, or null for a file at the root."""
    return try_element_at(split(path, "/"), lit(-2))


def folder_path(path: ColumnLike) -> Column:
    """Return the path of a file's parent folder, or ``''`` for a file at the root."""
    return call_function(
        "substring_index", as_column(path), lit("/"), _folder_count(path)
    )


def ancestor_folders(path: ColumnLike) -> Column:
    """Return the ancestor paths of a file's parent folder, nearest first and ending at the root (``''``)."""
    depth = _folder_count(path)
    return transform(
        array_repeat(path, depth),
        lambda full_path, i: call_function(
            "substring_index", full_path, lit("/"), depth - i - 1
        ),
    )


def _folder_count(path: ColumnLike) -> Column:
    return octet_length(path) - octet_length(replace(path, lit("/")))
