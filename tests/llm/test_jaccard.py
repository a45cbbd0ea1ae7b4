"""Tests for the Jaccard similarity join against brute-force pairwise comparison."""

import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from langcensus.llm import jaccard, jobs
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    components,
    apply_random_edits,
    generate_text,
    table,
    tokenize_words,
)
from tests.support import assert_rows_equal, read_records


def brute_force_clusters(records, width, threshold):
    tokenized_docs = [tokenize_words(text) for _, text in records]
    shingle_starts = [
        range(max(len(words) - width + 1, bool(words))) for words in tokenized_docs
    ]
    shingle_sets = [
        {tuple(words[start : start + width]) for start in starts}
        for words, starts in zip(tokenized_docs, shingle_starts)
    ]

    def is_similar(i, j):
        return shingle_sets[i] and len(shingle_sets[i] & shingle_sets[j]) >= Fraction(
            str(threshold)
        ) * len(shingle_sets[i] | shingle_sets[j])

    ids = [doc_id for doc_id, _ in records]
    return [
        (doc_id, len(shingles), *assignment)
        for doc_id, shingles, assignment in zip(
            ids, shingle_sets, components(ids, is_similar)
        )
    ]


def make_corpus():
    base_text = generate_text("base", 120)
    boilerplate = generate_text("banner", 15)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE two three",
        base_text,
        base_text.upper(),
        base_text,
    ]
    texts += [apply_random_edits(base_text, n, n % 4) for n in range(50)]
    texts += [f"{boilerplate} {generate_text(n % 20, n % 7)}" for n in range(40)]
    chain_words = generate_text("chain", 400).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 6)]
    records = list(zip(random.Random(1).sample(range(-100, 9000), len(texts)), texts))
    return [
        *records,
        records[16],
        (records[3][0], base_text),
        (None, base_text),
        (None, "alone"),
        (None, None),
    ]


@pytest.mark.parametrize(
    ("width", "threshold", "block_entries"),
    [(4, 0.85, 250_000), (5, 0.8, 600), (1, 0.5, 40)],
)
def test_clusters_match_brute_force(
    spark, small_batches, width, threshold, block_entries
):
    result_df = jaccard.near_duplicate_classes(
        table(spark, make_corpus()), width, threshold, block_entries
    )
    assert_rows_equal(result_df, brute_force_clusters(make_corpus(), width, threshold))


def test_large_table_plan_matches_brute_force(spark, as_if_huge):
    assert_rows_equal(
        jaccard.near_duplicate_classes(table(spark, make_corpus())),
        brute_force_clusters(make_corpus(), 5, 0.8),
    )


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{n}" for n in range(23)]
    records = [
        (1, " ".join(words)),
        (2, " ".join(words[:20])),
        (3, " ".join(words[4:])),
    ]
    result_df = jaccard.near_duplicate_classes(table(spark, records), 4, 0.85)
    assert_rows_equal(result_df, [(1, 20, 1, 1), (2, 17, 1, 1), (3, 16, 3, 0)])


def test_compares_long_texts_without_truncation(spark):
    prefix = generate_text("opening", 60_000)
    long_text = generate_text("long", 200_000)
    records = [
        (1, f"{prefix} {long_text}"),
        (2, f"{prefix} {generate_text(2, 60_000)}"),
        (3, f"{prefix} {apply_random_edits(long_text, 0, 99)}"),
    ]
    assert_rows_equal(
        jaccard.near_duplicate_classes(table(spark, records)),
        brute_force_clusters(records, 5, 0.8),
    )


def test_counts_overlaps_across_sparse_and_dense_columns():
    rng = np.random.default_rng(0)
    left, right = (
        rng.random((num_rows, 3000)) < np.linspace(0, 0.1, 3000)
        for num_rows in (150, 90)
    )
    blocks = (
        pa.chunked_array([pa.array([np.flatnonzero(row) for row in matrix])])
        for matrix in (left, right)
    )
    assert np.array_equal(jaccard._count_overlaps(*blocks), left.astype(int) @ right.T)


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = generate_text(0, 200)
    records = [
        (4, text),
        (4, text),
        (None, text),
        (9, apply_random_edits(text, 0, 1)),
        (5, "other"),
        (6, None),
        (7, ""),
    ]
    extra_columns = {
        name: lit(name)
        for name in ("node", "leader", "n_links", "fingerprint", "count")
    }
    docs_df = table(spark, records).withColumns(extra_columns)
    deduplicated_df = jaccard.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows_equal(
        deduplicated_df,
        [
            (*record, *extra_columns)
            for record in [(4, text), (5, "other"), (6, None), (7, "")]
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert jaccard.near_duplicate_classes(table(spark, [])).count() == 0


def test_job_on_sample_data(spark, small_dir):
    records = [
        (row["doc_id"], row["text"]) for row in read_records(small_dir, "documents")
    ]
    assert_rows_equal(
        jobs.link_similar_documents(spark, small_dir),
        brute_force_clusters(records, 4, 0.85),
    )
