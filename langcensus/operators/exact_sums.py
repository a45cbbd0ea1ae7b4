"""Exact summation of arbitrary-precision decimal strings.

No fixed-width type represents both ``1e30`` and ``1e-30`` exactly, so each number is split into six-digit
groups (base 1,000,000). Groups with the same power are summed as plain integers, by any aggregation and in
any order, and carries are propagated once at the end.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    collect_list,
    concat,
    expr,
    isnotnull,
    least,
    length,
    lit,
    ltrim,
    pmod,
    posexplode,
    regexp_extract,
    reverse,
    sort_array,
    translate,
    try_add,
    try_multiply,
    when,
)

from langcensus.functions.columns import (
    ColumnLike,
    as_column,
    let,
    record,
    expand_struct,
)
from langcensus.functions.numbers import is_decimal

# Six-digit groups allow nine trillion terms per sum without 64-bit overflow.
_DIGITS_PER_GROUP = 6
_WIDE_DECIMAL_TYPE = "decimal(38,0)"


def explode_digit_groups(df: DataFrame, number: ColumnLike) -> DataFrame:
    """Explode ``number`` into one row per digit group, each representing ``digits * 1000000 ** power``.

    Invalid decimal strings are treated as 0. ``is_first`` marks exactly one group per input row, for row counts.
    Integers below one million, the common case, produce a single group. Supports streaming DataFrames.
    """
    text = as_column(number)
    mantissa = regexp_extract(text, r"[0-9.]+", 0)
    exponent = regexp_extract(text, r"[eE]([+-]?[0-9]+)", 1)
    # Clamp exponents longer than 18 digits to +/-10 ** 18, which keeps the term outside the range of other terms.
    fallback_exponent = (
        when(exponent == "", 0)
        .when(exponent.startswith("-"), -(10**18))
        .otherwise(10**18)
    )
    exponent = coalesce(
        exponent.try_cast("decimal(18,0)").cast("bigint"), fallback_exponent
    )
    scale = exponent - length(regexp_extract(text, r"\.([0-9]*)", 1))
    parts = (
        when(
            text.rlike(r"\A[0-9]++\z"), record(figures=text, scale=lit(0), sign=lit(1))
        )
        .when(
            is_decimal(text),
            record(figures=translate(mantissa, ".", ""), scale=scale, sign=_sign(text)),
        )
        .otherwise(record(figures=lit("0"), scale=lit(0), sign=lit(1)))
    )
    padded_sql = f"concat(figures, repeat('0', int(pmod(scale, {_DIGITS_PER_GROUP}))))"
    reversed_groups_sql = f"""
        CASE WHEN scale = 0 AND length(figures) <= {_DIGITS_PER_GROUP} THEN array(reverse(figures))
             ELSE regexp_extract_all(reverse({padded_sql}), '.{{1,{_DIGITS_PER_GROUP}}}', 0) END
    """
    parsed = df.select("*", expand_struct(parts))
    groups = parsed.select(
        "*", posexplode(expr(reversed_groups_sql)).alias("place", "group")
    )
    return groups.select(
        *df.columns,
        expr(
            f"(scale - pmod(scale, {_DIGITS_PER_GROUP})) DIV {_DIGITS_PER_GROUP} + place AS power"
        ),
        expr("sign * bigint(reverse(group)) AS digits"),
        expr("place = 0 AS is_first"),
    )


def sum_digit_groups(groups: DataFrame, *keys: ColumnLike) -> DataFrame:
    """Sum ``digits`` per key and ``power``."""
    return groups.groupBy(*keys, "power").agg(F.sum("digits").alias("digits"))


def truncated_total() -> Column:
    """Aggregate summed ``digits``, one row per ``power``, into a total truncated toward zero.

    The result is null only if it overflows 64 bits. Rows with a null power are ignored.
    """
    groups = collect_list(
        when(isnotnull("power"), record(power="power", digits="digits"))
    )
    return let(sort_array(groups), _propagate_carry)


def _sign(text: Column) -> Column:
    return when(ltrim(text).startswith("-"), -1).otherwise(1)


def _propagate_carry(groups: Column) -> Column:
    sentinel = array(record(power=lit(0).cast("bigint"), digits=lit(0).cast("bigint")))
    initial = record(
        power=lit(0).cast("bigint"),
        value=lit(0).cast(_WIDE_DECIMAL_TYPE),
        inexact=lit(False),
    )

    def scale_factor(acc: Column, group: Column) -> Column:
        """Return the factor between two powers, capped at 1e30: enough to shift any group sum to 0 or past 64 bits."""
        shift = _DIGITS_PER_GROUP * least(F.abs(group["power"] - acc["power"]), lit(5))
        return concat(lit("1e"), shift.cast("string")).cast(_WIDE_DECIMAL_TYPE)

    def carry_fraction(acc: Column, group: Column) -> Column:
        divisor = scale_factor(acc, group)
        remainder = pmod(acc["value"], divisor)
        value = (
            call_function("div", acc["value"] - remainder, divisor).cast(
                _WIDE_DECIMAL_TYPE
            )
            + group["digits"]
        )
        return record(
            power=group["power"], value=value, inexact=acc["inexact"] | (remainder != 0)
        )

    def accumulate_integer(acc: Column, group: Column) -> Column:
        value = try_add(
            try_multiply(acc["value"], scale_factor(acc, group)), group["digits"]
        )
        return record(power=group["power"], value=value, inexact=lit(False))

    integer_groups_desc = reverse(F.filter(groups, lambda group: group["power"] >= 0))
    integer_part = aggregate(
        concat(integer_groups_desc, sentinel), initial, accumulate_integer
    )

    def truncate(fraction: Column) -> Column:
        floor = try_add(integer_part["value"], fraction["value"])
        return (
            when(fraction["inexact"] & (floor < 0), floor + 1)
            .otherwise(floor)
            .try_cast("bigint")
        )

    return aggregate(
        concat(F.filter(groups, lambda group: group["power"] < 0), sentinel),
        initial,
        carry_fraction,
        truncate,
    )
