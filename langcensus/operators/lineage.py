"""Checkpoints and scratch tables that keep intermediate results available after executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, octet_length
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from langcensus.session import get_broadcast_threshold, is_local
from langcensus.sources.files import Folder

_WORD_BYTES = 8


class Measured(NamedTuple):
    """A checkpointed DataFrame with its exact row count and its in-memory size."""

    rows: DataFrame
    row_count: int
    size_bytes: int

    @property
    def fits_broadcast(self) -> bool:
        return self.size_bytes <= get_broadcast_threshold(self.rows.sparkSession)

    def where(self, condition: Column) -> "Measured":
        """Filter the rows. ``row_count`` and ``size_bytes`` are not recomputed, so they become upper bounds."""
        return self._replace(rows=self.rows.where(condition))

    def renamed(self, *columns: str) -> "Measured":
        return self._replace(rows=self.rows.toDF(*columns))

    def for_join(self) -> DataFrame:
        """Return the rows with a broadcast or sort-merge hint based on measured size rather than Spark's estimate."""
        return self.rows.hint("broadcast" if self.fits_broadcast else "merge")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach: the session's ``spark.checkpoint.dir``.

    Only a local session without that setting falls back to a temporary folder, which goes when the process ends.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="langcensus-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize_as_parquet(rows: DataFrame, path: str) -> DataFrame:
    """Write the rows to Parquet and read them back. Unlike a checkpoint, this is compressed, prunable and of known size."""
    rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_tables(
    spark: SparkSession, purpose: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that materializes DataFrames in a new scratch directory, which is deleted on exit.

    Any result needed after the ``with`` block must be checkpointed inside it.
    """
    scratch_name = f"{purpose}-{uuid.uuid4().hex}"
    checkpoint_dir = Folder(spark, get_checkpoint_dir(spark))
    try:
        yield lambda rows: materialize_as_parquet(
            rows, f"{checkpoint_dir.root}/{scratch_name}/{uuid.uuid4().hex}"
        )
    finally:
        checkpoint_dir.remove(scratch_name)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to shared storage, truncating its lineage."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint the DataFrame and compute the given aggregates in the same pass."""
    observation = Observation()
    metric_cols = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return checkpoint(rows.observe(observation, *metric_cols)), observation.get


def checkpoint_and_measure(rows: DataFrame) -> Measured:
    """Checkpoint and measure the DataFrame, so that callers can choose a plan based on its actual size."""
    fields = rows.schema.fields
    row_bytes = sum(
        map(_variable_bytes, fields),
        lit(_WORD_BYTES * (len(fields) + 1)).cast("bigint"),
    )
    checkpointed, metrics = checkpoint_with_metrics(
        rows, row_count=count("*"), size_bytes=F.sum(row_bytes)
    )
    return Measured(checkpointed, metrics["row_count"], metrics["size_bytes"] or 0)


def _variable_bytes(field: StructField) -> Column | int:
    if isinstance(
        field.dataType, (StringType, BinaryType, ArrayType, MapType, StructType)
    ):
        return coalesce(octet_length(col(field.name).cast("string")), lit(0))
    return 0
