"""DataFrame helpers shared by the operators: row keys, size-limited Arrow batches and shard counts."""

import math
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, when, xxhash64
from pyspark.sql.types import StructType

from langcensus.operators.joins import lookup_join
from langcensus.session import pickle_module_by_value

pickle_module_by_value(__name__)

KEY = "_llm_key"

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20


def with_key(
    df: DataFrame, id_column: str = "doc_id", content: Iterable[str] = ("text",)
) -> DataFrame:
    """Add ``KEY``, a non-null surrogate key that is equal only for rows with the same id and content.

    The key is the id itself, which is cheap to shuffle. Null or duplicate ids fall back to a hash of id and content.
    """
    count_column = "_llm_repeats"
    keyed_df = df.drop(count_column).withColumn(KEY, col(id_column).cast("long"))
    duplicate_keys = (
        keyed_df.groupBy(KEY)
        .agg(count("*").alias(count_column))
        .where(col(count_column) > 1)
    )
    # Include a literal because all-null inputs hash to a small number, which could collide with an id.
    row_hash = xxhash64(lit(True), KEY, *content)
    key = coalesce(when(col(count_column).isNull(), col(KEY)), row_hash)
    return (
        lookup_join(keyed_df, duplicate_keys, KEY, "left")
        .withColumn(KEY, key)
        .drop(count_column)
    )


def exclude_keys(keyed_df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Anti-join ``keyed_df`` against ``excluded_df`` on ``KEY``, then drop the key column."""
    return lookup_join(keyed_df, excluded_df.select(KEY).distinct(), KEY, "anti").drop(
        KEY
    )


def shard_count(spark: SparkSession, total_size: int | None, shard_size: int) -> int:
    """Return the number of shards for a target of ``shard_size`` each, but at least the default parallelism."""
    return max(
        math.ceil((total_size or 0) / shard_size), spark.sparkContext.defaultParallelism
    )


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to Arrow batches, limited to a few megabytes each to bound its memory use.

    Sets the batch size in the session config unless it is already set.
    """
    if df.sparkSession.conf.get(BATCH_BYTES_SETTING, None) is None:
        df.sparkSession.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield from func(batch.rename_columns(column_names))
        # The Python worker is reused across tasks and would otherwise retain the memory Arrow has freed.
        pa.default_memory_pool().release_unused()

    # Use positional names because Spark would parse a dot in a column name as nested field access.
    column_names = df.columns
    return df.toDF(*(f"_{index}" for index in range(len(column_names)))).mapInArrow(
        process_partition, schema
    )


def derive_columns(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], list[pa.Array]],
    columns_ddl: str,
    drop: Iterable[str] = (),
) -> DataFrame:
    """Append the columns in ``columns_ddl``, computed per batch by ``func``, replacing any with the same name."""
    derived_schema = StructType.fromDDL(columns_ddl)
    retained_schema = df.drop(*drop, *derived_schema.names).schema
    retained_indices = [
        index for index, name in enumerate(df.columns) if name in retained_schema.names
    ]
    output_names = retained_schema.names + derived_schema.names

    def append_columns(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            [*map(batch.column, retained_indices), *func(batch)], output_names
        )

    return map_batches(
        df, append_columns, StructType(retained_schema.fields + derived_schema.fields)
    )
