"""Fuzzy matching of strings at edit distance 1."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit, overlay, xxhash64

from langcensus.functions.columns import as_column
from langcensus.operators.joins import lookup_join
from langcensus.operators.lineage import checkpoint
from langcensus.session import pickle_module_by_value

pickle_module_by_value(__name__)

# Base of the polynomial hash modulo 2**64. It is odd, so it has a modular inverse.
_HASH_BASE = 0x5851F42D4C957F2D


def one_edit_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return all pairs of left and right strings that differ by one insertion, deletion or substitution.

    Each side must have a single column of distinct strings, and ``left`` should be the smaller side. Strings at
    edit distance 1 are equal after deleting at most one character from each, so an equi-join on deletion variants
    finds every match without blocking. That join shuffles only integers, which keeps its cost linear in string
    length. The strings are joined back afterwards to verify each candidate pair.
    """
    (left_col,), (right_col,) = left.columns, right.columns
    left = checkpoint(left.withColumn("left_id", xxhash64(left_col)))
    right = right.withColumn("right_id", xxhash64(right_col))
    left_variants = left.mapInArrow(
        _hash_deletion_variants, "id long, gap long, variant long"
    ).toDF("left_id", "left_gap", "variant")
    right_variants = right.mapInArrow(
        _hash_deletion_variants, "id long, gap long, variant long"
    ).toDF("right_id", "right_gap", "variant")
    candidates = (
        lookup_join(right_variants, left_variants, "variant")
        .join(left, "left_id")
        .join(right, "right_id")
    )

    def delete_char(column: str, position: Column | str) -> Column:
        return overlay(column, lit(""), as_column(position).cast("int"), 1)

    # A gap is the first position in a run of equal characters. A substituted character starts a run on at least one side.
    substitution_pos = greatest("left_gap", "right_gap")
    is_match = (
        (delete_char(left_col, "left_gap") == col(right_col))
        | (delete_char(right_col, "right_gap") == col(left_col))
        | (
            delete_char(left_col, substitution_pos)
            == delete_char(right_col, substitution_pos)
        )
    )
    return (
        candidates.where(is_match & (col(left_col) != col(right_col)))
        .select(left_col, right_col)
        .distinct()
    )


def _hash_deletion_variants(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """For each (text, id) row, hash the full text and each distinct variant with the character at ``gap`` deleted."""
    for batch in filter(len, batches):
        # Append a NUL terminator, whose deletion variant is the original text.
        texts = [(text or "") + "\0" for text in batch[0].to_pylist()]
        lengths = np.array(list(map(len, texts)))
        ends = np.repeat(np.cumsum(lengths), lengths)
        starts = ends - np.repeat(lengths, lengths)
        char_codes = (
            np.frombuffer("".join(texts).encode("utf-32-le"), "<u4").astype(np.uint64)
            + 1
        )
        char_codes[ends - 1] = 0

        factors = _HASH_BASE, pow(_HASH_BASE, -1, 2**64)
        powers, inverses = (
            np.cumprod(np.full(len(char_codes) + 1, factor, np.uint64))
            for factor in factors
        )
        prefix_sums = np.insert(np.cumsum(char_codes * powers[:-1]), 0, 0)
        hashes = (prefix_sums[:-1] - prefix_sums[starts]) * inverses[starts] + (
            prefix_sums[ends] - prefix_sums[1:]
        ) * inverses[starts + 1]
        is_distinct = (char_codes != np.roll(char_codes, 1)) | (char_codes == 0)
        ids = np.repeat(batch[1].to_numpy(), lengths)
        gaps = np.arange(len(char_codes)) - starts + 1
        yield pa.record_batch(
            {"id": ids, "gap": gaps, "variant": hashes.view(np.int64)}
        ).filter(is_distinct)
