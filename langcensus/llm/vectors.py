"""Validate embeddings and convert them to NumPy arrays."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, array_max, array_min, desc, lit

from langcensus.llm.arrays import from_lists
from langcensus.session import pickle_module_by_value

pickle_module_by_value(__name__)


class EmbeddingStats(NamedTuple):
    """The most common dimension among a table's valid vectors, and the number of vectors with that dimension."""

    dimensions: int
    vectors: int


def is_valid_embedding(dimensions: int | None = None) -> Column:
    """Check that ``embedding`` is non-null, non-zero, has only finite components and matches ``dimensions`` if set."""
    min_value = array_min("embedding")
    max_value = array_max("embedding")
    size = F.size("embedding")
    is_finite = (
        (min_value > float("-inf"))
        & (max_value < float("inf"))
        & (F.size(array_compact("embedding")) == size)
    )
    has_expected_size = lit(True) if dimensions is None else size == dimensions
    return (
        has_expected_size & is_finite & ((min_value != 0) | (max_value != 0))
    ).eqNullSafe(True)


def compute_embedding_stats(df: DataFrame) -> EmbeddingStats:
    size_counts_df = (
        df.where(is_valid_embedding())
        .groupBy(F.size("embedding").alias("dimensions"))
        .count()
    )
    return EmbeddingStats(
        *(size_counts_df.orderBy(desc("count"), desc("dimensions")).first() or (1, 0))
    )


def as_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more equal-length vectors to a float64 matrix with one row per vector."""
    return (
        from_lists(embeddings)[0]
        .to_numpy()
        .astype(np.float64)
        .reshape(len(embeddings), -1)
    )
