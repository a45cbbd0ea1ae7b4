"""Vectorised tokenisation of text batches into 64-bit word hashes.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_count

from langcensus.llm.arrays import (
    MULTIPLIER,
    from_binary,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)
from langcensus.session import pickle_module_by_value

pickle_module_by_value(__name__)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def count_words(text: Column | str) -> Column:
    """Return the word count, or 0 for null text."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes, computed after ASCII lower-casing, and the word count of each text."""
    data, offsets = from_binary(texts)
    starts, lengths, counts = find_words(data, offsets)
    return hash_spans(lower_case(data), starts, lengths), counts


def lower_case(data: np.ndarray) -> np.ndarray:
    return data | is_between(data, "A", "Z") * np.uint8(32)


def is_between(data: np.ndarray, first: str, last: str) -> np.ndarray:
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def find_words(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start and length of each word in the concatenated texts, and the word count of each text."""
    is_word_byte = ~((data == ord(" ")) | is_between(data, "\t", "\r"))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    return starts, ends - starts, np.diff(np.searchsorted(starts, offsets))


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the eight-byte sliding window at each position as a little-endian integer."""
    return np.ndarray(
        len(data), "<i8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash the full contents of each byte span. Spans must be non-empty."""
    chunk_counts = (lengths + 7) >> 3
    offsets = lengths_to_offsets(chunk_counts)
    chunk_idx = concat_ranges(0, chunk_counts)
    values = uint64_windows(data)[np.repeat(starts, chunk_counts) + 8 * chunk_idx]
    values[offsets[1:] - 1] <<= 8 * (-lengths & 7)
    return mix64(
        np.add.reduceat(mix64(values + chunk_idx * MULTIPLIER), offsets[:-1]) + lengths
    )
