"""Approximate aggregations that scan the data once and shuffle only mergeable sketches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    from_json,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    pmod,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)

from langcensus.session import get_shuffle_partitions

# 2 ** 14 HyperLogLog registers give a standard error of 0.8%.
_REGISTER_BITS = 14

# A frequent-items sketch with m counters has a maximum error of 3.5 / m of the total row count.
_COUNTERS_PER_ERROR = 3.5


def approx_distinct(first_col: str, *other_cols: str) -> Column:
    """Return an aggregate that estimates the distinct count over the columns, ignoring rows where any is null."""
    all_not_null = col(first_col).isNotNull()
    for column in other_cols:
        all_not_null &= col(column).isNotNull()
    return hll_sketch_estimate(
        hll_sketch_agg(
            when(all_not_null, xxhash64(first_col, *other_cols)), _REGISTER_BITS
        )
    )


def frequent_rows(df: DataFrame, min_support: float, count_column: str) -> DataFrame:
    """Return the distinct rows with a relative frequency of at least ``min_support``, with estimated counts.

    There are no false negatives, and no row below half of ``min_support`` is returned. The count error is at
    most ``min_support / 4`` of all rows. Sketches are merged in two stages, so no single task receives them all.
    """
    max_error = min_support / 4
    num_counters = round(_COUNTERS_PER_ERROR / max_error)
    items = df.select(
        to_json(struct(*df.columns)).alias("item"),
        pmod(
            spark_partition_id(),
            lit(min(get_shuffle_partitions(df.sparkSession), 1024)),
        ).alias("branch"),
    )
    partial_sketches = items.groupBy("branch").agg(
        expr(f"approx_top_k_accumulate(item, {num_counters})").alias("sketch"),
        count("*").alias("rows"),
    )
    # Group by a constant to handle empty input, since combining zero sketches raises an error.
    merged = partial_sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
        F.sum("rows").alias("rows"),
    )
    top_k = merged.select(
        "rows", expr(f"inline(approx_top_k_estimate(sketch, {round(2 / min_support)}))")
    )
    frequent = top_k.where(col("count") >= col("rows") * (min_support - max_error))
    parsed = frequent.select(
        from_json("item", df.schema).alias("item"), col("count").alias(count_column)
    )
    return parsed.select("item.*", count_column)
