"""Equi-joins that handle data skew by salting hot keys."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from langcensus.operators.lineage import Measured, checkpoint_and_measure
from langcensus.session import get_shuffle_partitions, get_max_task_rows

# Expected sample count for a key at the hot-key threshold, enough to estimate its size to about 3%.
_SAMPLES_PER_HOT_KEY = 1000

_SALT = "_join_salt"


def find_hot_keys(df: DataFrame, key: str) -> list[Any]:
    """Return the values of ``key`` that have too many rows for one task.

    The result is capped at the number of shuffle partitions: any further key is smaller than an
    average partition, so a plain shuffle handles it. Counts are estimated from a sample, since they
    only affect partitioning and never change a result.
    """
    spark = df.sparkSession
    sample_threshold = min(_SAMPLES_PER_HOT_KEY, get_max_task_rows(spark))
    sample_counts = (
        df.select(key)
        .sample(sample_threshold / get_max_task_rows(spark), seed=0)
        .groupBy(key)
        .count()
    )
    hot_key_counts = sample_counts.where(col("count") > sample_threshold).orderBy(
        desc("count")
    )
    return [row[key] for row in hot_key_counts.take(get_shuffle_partitions(spark))]


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame | Measured,
    key: str,
    how: str = "inner",
    source: DataFrame | None = None,
) -> DataFrame:
    """Join potentially skewed ``facts`` to a ``lookup`` table with few rows per key.

    The lookup is measured and broadcast if it fits the threshold. Otherwise both sides are shuffled,
    with hot keys salted across all partitions. ``how`` is ``inner``, ``left``, ``semi`` or ``anti``.
    If ``facts`` is expensive to compute, pass its upstream ``source`` to detect hot keys there instead.
    """
    if not isinstance(lookup, Measured):
        lookup = checkpoint_and_measure(lookup)
    if lookup.fits_broadcast or not (
        hot_keys := find_hot_keys(facts if source is None else source, key)
    ):
        return facts.join(lookup.for_join(), key, how)
    return (
        _add_salt(facts, key, hot_keys)
        .join(_replicate_hot_keys(lookup.rows, key, hot_keys), [key, _SALT], how)
        .drop(_SALT)
    )


def fan_out_join(
    left: DataFrame, right: DataFrame, key: str, hot_keys: Sequence[Any]
) -> DataFrame:
    """Perform a one-to-many left join, salting ``right`` to spread its ``hot_keys`` across tasks.

    Every hot key must occur in ``right``.
    """
    if not hot_keys:
        return left.join(right, key, "left")
    salted = _add_salt(right, key, hot_keys).withColumn("matched", lit(True))
    joined = _replicate_hot_keys(left, key, hot_keys).join(salted, [key, _SALT], "left")
    return joined.where(col("matched") | ~null_safe_isin(key, hot_keys)).drop(
        _SALT, "matched"
    )


def null_safe_isin(key: str, values: Sequence[Any]) -> Column:
    """Check whether the column is in ``values``, treating null as equal to null."""
    is_in_values = col(key).isin([value for value in values if value is not None])
    return when(col(key).isNull(), None in values).otherwise(is_in_values)


def _add_salt(df: DataFrame, key: str, hot_keys: Sequence[Any]) -> DataFrame:
    """Salt hot keys by hashing the row and partition ID, which spreads duplicates and is stable across task retries."""
    hashable_cols = (
        col(f"`{name}`")
        for name, dtype in df.dtypes
        if "map<" not in dtype and "`" not in name
    )
    salt = pmod(
        xxhash64(spark_partition_id(), *hashable_cols),
        lit(get_shuffle_partitions(df.sparkSession)),
    )
    return df.withColumn(
        _SALT, when(null_safe_isin(key, hot_keys), salt).otherwise(0).cast("int")
    )


def _replicate_hot_keys(df: DataFrame, key: str, hot_keys: Sequence[Any]) -> DataFrame:
    max_salt = when(
        null_safe_isin(key, hot_keys), get_shuffle_partitions(df.sparkSession) - 1
    ).otherwise(0)
    return df.withColumn(_SALT, explode(sequence(lit(0), max_salt)))
