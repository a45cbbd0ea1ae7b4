"""Numeric string parsing and ratios with exact rounding."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, coalesce, lit, try_divide, when

from langcensus.functions.columns import ColumnLike, as_column

_COUNT_TYPE = "decimal(19,0)"


def is_decimal(text: ColumnLike) -> Column:
    """Check that the text is a finite decimal number, allowing a sign, an exponent and surrounding spaces.

    A cast is not strict enough, because it also accepts ``NaN``, ``Infinity`` and ``12d``.
    """
    pattern = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z"
    return coalesce(as_column(text).rlike(pattern), lit(False))


def is_negative(text: ColumnLike) -> Column:
    """Check that the text is a negative decimal number, however small its magnitude."""
    return as_column(text).rlike(r"\A *-[0.]*[1-9]") & is_decimal(text)


def double_or_null(text: ColumnLike) -> Column:
    """Parse a decimal string as a double; return null for any other text."""
    return when(is_decimal(text), as_column(text).try_cast("double"))


def rounded_ratio(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """Return a ratio of counts, rounded half up to three decimal places; null if the denominator is 0.

    Uses decimal division because a floating-point result can fall just below a rounding tie such as 201/400.
    """
    return F.round(_divide(as_column(numerator), denominator), 3).cast("double")


def rounded_percent(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """Return a ratio of counts as a percentage, rounded half even to one decimal; null if the denominator is 0."""
    return bround(_divide(as_column(numerator) * 100, denominator), 1).cast("double")


def _divide(numerator: Column, denominator: ColumnLike) -> Column:
    return try_divide(
        numerator.cast(_COUNT_TYPE), as_column(denominator).cast(_COUNT_TYPE)
    )
