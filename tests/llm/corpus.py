"""Synthetic test data and shared helpers for the LLM tests."""

import random
import re
import string

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from langcensus.llm.words import WORD_PATTERN

# Use tiny Arrow batches to catch code that assumes the whole corpus arrives in one batch.
SMALL_BATCHES = {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One  TWO\tthree",
    "É é ß 漢字 🙂 a b \x00 \x1c",
    "x" * 5000,
]

VECTOR_SCHEMA = "vec_id long, embedding array<float>"
EDGE_CASE_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, float("nan")],
    [float("-inf"), 1.0],
    [1.0, 0.0, 0.0],
]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def table(spark, records, schema="doc_id long, text string"):
    spark_schema = StructType.fromDDL(schema)
    row_dicts = [dict(zip(spark_schema.names, record)) for record in records]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(spark_schema)), spark_schema
    )


def tokenize_words(text):
    return re.findall(WORD_PATTERN, (text or "").translate(_LOWER))


def generate_text(seed, num_words, vocab_size=5000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def apply_random_edits(text, seed, num_edits):
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"e{rng.randrange(10**6)}"
    return " ".join(words)


def components(ids, is_linked):
    """Yield (minimum ID in its connected component, degree) for each row by testing all pairs of row indices."""
    rows = range(len(ids))
    neighbours = [
        [other for other in rows if other != row and is_linked(row, other)]
        for row in rows
    ]
    for row in rows:
        visited, frontier = {row}, {row}
        while (
            frontier := {other for node in frontier for other in neighbours[node]}
            - visited
        ):
            visited |= frontier
        yield min(
            (ids[node] for node in visited if ids[node] is not None), default=None
        ), len(neighbours[row])
