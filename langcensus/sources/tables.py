"""Read input tables, each a Parquet file or folder, with their declared schemas."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from langcensus.schemas import INPUT_SCHEMAS


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def spread(df: DataFrame) -> DataFrame:
    """Repartition documents before parsing if there are too few input files to use all cores.

    Parsing a document costs far more than shuffling it. Inputs with enough files are returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or not 0 < len(df._jdf.inputFiles()) < parallelism:
        return df
    return df.repartition(parallelism)


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small local DataFrame, such as for job metrics, that can be evaluated without running tasks."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def range_partition_and_sort(df: DataFrame, *columns: str) -> DataFrame:
    """Range-partition and sort by ``columns`` to enable data skipping on Parquet files and row groups."""
    return df.repartitionByRange(*columns).sortWithinPartitions(*columns)


def build_pushdown_in_filter(column: str, values: Iterable[int]) -> Column:
    """Build an ``IN`` predicate over many integers that can be pushed down to the Parquet scan."""
    in_list = ", ".join(map(str, values))
    return expr(f"{column} IN ({in_list})") if in_list else lit(False)
