"""Jobs that run each operator on its full input table with production parameters."""

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    crc32,
    length,
    lit,
    regexp_extract,
    sha2,
    size,
    xxhash64,
)

from langcensus.llm import (
    bpe,
    cotraining,
    extraction,
    grid_join,
    jaccard,
    language_model,
    mixing,
    neighbours,
    repeats,
)
from langcensus.llm.frames import derive_columns
from langcensus.llm.reputation import Rule, filter_urls, read_public_suffixes, url_path
from langcensus.llm.tables import read_corpus_table
from langcensus.llm.words import count_words
from langcensus.operators.lineage import checkpoint
from langcensus.sources.tables import spread

QUALITY = cotraining.CoTrainingConfig(wanted={"quality": 1, "toxic": 0})
SOURCE_WEIGHTS = mixing.cyclic_weights(5, 2, 1)
URL_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a suffix tree language model on 90% of the documents, then score all of them."""
    docs = _documents(spark, data_dir)
    held_out = (crc32(col("doc_id").cast("string")) % 10).eqNullSafe(0)
    model = language_model.train_suffix_tree(docs.where(~held_out))
    return language_model.score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def classify_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict quality and toxicity probabilities for each document, and flag whether to keep it."""
    return cotraining.classify(
        _documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "labels"),
        QUALITY,
    )


def encode_and_decode_documents(
    spark: SparkSession, data_dir: str, ranks_path: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and the SHA-256 digests of both outputs."""
    tokenizer = bpe.read_tokenizer(ranks_path)

    def compute_digests(batch: pa.RecordBatch) -> list[pa.Array]:
        packed_ids = (ids.values.to_numpy().astype("<u4") for ids in batch["token_ids"])
        decoded = tokenizer.decode_all(batch["token_ids"]).to_pylist()
        return [
            pa.array([hashlib.sha256(value).hexdigest() for value in values])
            for values in (packed_ids, decoded)
        ]

    encoded = bpe.encode(
        _documents(spark, data_dir).select("doc_id", "text"), tokenizer
    )
    with_counts = encoded.withColumn("n_tokens", size("token_ids").cast("long"))
    return derive_columns(
        with_counts,
        compute_digests,
        "ids_sha256 string, decoded_sha256 string",
        drop=["token_ids"],
    )


def find_nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all embeddings and find the 10 nearest neighbours of each vector whose id is divisible by 100."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return neighbours.search_index(
        neighbours.build_index(vectors), vectors.where("vec_id % 100 = 0"), k=10
    )


def link_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose four-word shingle sets have a Jaccard similarity of at least 0.85."""
    return jaccard.near_duplicate_classes(
        _documents(spark, data_dir), width=4, threshold=0.85
    )


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix sources with cyclic weights 5, 2, 1 and report how many words each document contributes."""
    docs = _documents(spark, data_dir)
    doc_hash = xxhash64("doc_id", "text").alias("identity")
    doc_sizes = checkpoint(
        docs.select("doc_id", "source", count_words("text").alias("size"), doc_hash)
    )
    mix = mixing.mix_sources(
        doc_sizes, SOURCE_WEIGHTS, size=col("size"), identity=col("identity")
    )
    sources = broadcast(mix.sources.withColumnRenamed("source", "name"))
    mixed = mix.documents.join(sources, col("source").eqNullSafe(col("name")))
    return mixed.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def link_similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings with a cosine similarity of at least 0.9 and keep the first in each cluster."""
    return grid_join.near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), min_cosine=0.9
    )


def measure_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of at least 100 bytes and summarise the removed and retained text per document."""
    deduplicated = repeats.remove_repeats(
        _documents(spark, data_dir).select("doc_id", "text"), min_bytes=100
    )
    n_removed = aggregate(
        "removed",
        lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
    return deduplicated.select(
        "doc_id",
        (length("kept") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def judge_urls(
    spark: SparkSession, data_dir: str, suffixes_path: str | None = None
) -> DataFrame:
    """Allow or block each page URL using ``URL_RULES``, falling back to host reputation.

    Pages join to labels on the document id at the end of the URL path; low-quality or toxic pages count as bad.
    ``suffixes_path`` overrides the bundled public suffix list.
    """
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    labels = read_corpus_table(spark, data_dir, "labels")
    doc_id = regexp_extract(url_path("url"), r"/([0-9]+)(?:\.html?|/)?$", 1).try_cast(
        "long"
    )
    outcomes = pages.withColumn("doc_id", doc_id).join(labels.distinct(), "doc_id")
    outcomes = outcomes.selectExpr("url", "quality = 0 OR toxic = 1 AS bad")
    verdicts = filter_urls(
        pages, outcomes, URL_RULES, suffixes=read_public_suffixes(suffixes_path)
    )
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "bad_rate", "bad_rate_bound"
    )


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = spread(read_corpus_table(spark, data_dir, "pages"))
    extracted = extraction.extract_main_text(
        pages, extraction.fit_block_classifier(pages)
    )
    return extracted.withColumn("n_chars", length("text").cast("long"))


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_corpus_table(spark, data_dir, "documents"))
