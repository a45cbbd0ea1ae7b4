"""Helpers for composing column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, isnotnull, struct, transform, when

ColumnLike = Column | str


def as_column(value: ColumnLike) -> Column:
    return col(value) if isinstance(value, str) else value


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind an expensive ``value`` so it is evaluated once per row, however often ``body`` references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def expand_struct(struct_col: Column) -> Column:
    """Expand an expensive struct into one column per field.

    With a plain projection, predicate pushdown re-evaluates the struct for every field a filter
    references. A generator blocks pushdown, so each document is parsed once regardless of downstream operations.
    """
    return inline(array(struct_col))


def record(**fields: ColumnLike) -> Column:
    """Build a struct from named fields. Structs compare field by field, in argument order."""
    return struct(*(as_column(value).alias(name) for name, value in fields.items()))


def most_frequent(value_col: str, count_col: str) -> Column:
    """Aggregate to a struct of the non-null ``value`` with the highest count and its negated count, ``rarity``.

    Ties are broken by the smallest value, so the result is independent of row order.
    """
    return F.min(
        when(isnotnull(value_col), record(rarity=-col(count_col), value=value_col))
    )
