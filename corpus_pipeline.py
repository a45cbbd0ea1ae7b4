"""Corpus pipeline: quality filtering, document and passage deduplication, source mixing and tokenization.

Each stage takes ``(spark, docs, sf_dir)``. All but the last preserve the ``documents`` schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from langcensus.llm import bpe, cotraining, jaccard, mixing, repeats
from langcensus.llm.jobs import QUALITY, SOURCE_WEIGHTS
from langcensus.llm.tables import DOCUMENT_COLUMNS, read_corpus_table
from langcensus.operators.lineage import (
    new_scratch_dir,
    scratch_tables,
    materialize_as_parquet,
)
from langcensus.sources.tables import spread


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the co-trained classifier flags as low quality or toxic.

    The classifier trains on these documents' ``labels``; if there are none, all rows are kept. Null and empty texts
    are scored normally, and duplicate rows are kept or dropped together. Like every stage, this drops extra columns.
    """
    return cotraining.filter_accepted(
        _select_document_columns(docs),
        read_corpus_table(spark, sf_dir, "labels"),
        QUALITY,
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles).

    Identical rows count as ordinary duplicates, null ids sort last, and documents with no words are always kept.
    """
    return jaccard.drop_near_duplicates(
        _select_document_columns(docs), width=5, threshold=0.8
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove later occurrences of duplicate passages of at least 100 bytes, and recompute ``n_chars``.

    Documents with all text removed are dropped. Those without duplicates, including null and empty ones, are unchanged.
    """
    docs = _select_document_columns(docs).withColumn(
        "has_text", col("text").isNotNull()
    )
    deduped = repeats.remove_repeats(docs, min_bytes=100, whole_characters=True)
    text = when(col("has_text"), col("kept").cast("string"))
    is_unchanged = size("removed") == 0
    n_chars = when(is_unchanged, col("n_chars")).otherwise(length(text))
    remaining = deduped.where(is_unchanged | (length("kept") > 0))
    return remaining.withColumns({"text": text, "n_chars": n_chars}).select(
        DOCUMENT_COLUMNS
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources with weights 5, 2, 1, 5, ...; each document appears up to three times with its original id.

    Null is treated as a separate source, null text has zero words, and duplicate rows are sampled equally often.
    """
    return mixing.mix_sources(_select_document_columns(docs), SOURCE_WEIGHTS).repeated()


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with ``token_ids`` and ``n_tokens``; null or empty text yields no tokens."""
    encoded = bpe.encode(_select_document_columns(docs), bpe.read_tokenizer())
    return encoded.withColumn("n_tokens", size("token_ids").cast("long"))


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("mixing", mix_sources),
    ("encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet for the next.

    The final table is written to ``output_dir``, which must not exist, or by default to a new shared directory.
    Intermediate tables are deleted at the end.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage) = STAGES
    with scratch_tables(spark, "pipeline") as materialize:
        for _, stage in intermediate_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return materialize_as_parquet(
            final_stage(spark, docs, sf_dir),
            output_dir or new_scratch_dir(spark, "tokens"),
        )


def _select_document_columns(docs: DataFrame) -> DataFrame:
    return spread(docs.select(DOCUMENT_COLUMNS))
