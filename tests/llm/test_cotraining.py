"""Tests for co-training on synthetic documents and held-out accuracy on the sample dataset."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from langcensus.llm import jobs
from langcensus.llm.cotraining import CoTrainingConfig, classify, filter_accepted
from langcensus.llm.logistic import fit_logistic, sigmoid
from langcensus.llm.tables import CORPUS_SCHEMAS, read_corpus_table
from tests.llm.corpus import EDGE_CASE_TEXTS, table
from tests.support import collect_dicts, rows, read_records

DOCUMENTS = CORPUS_SCHEMAS["documents"]
LABELS = CORPUS_SCHEMAS["labels"]


def make_document(doc_id, dialect, source):
    """Build a document with a vocabulary specific to its dialect and quality. Odd IDs are high quality."""
    rng, quality = random.Random(doc_id), doc_id % 2
    text = " ".join(
        f"{dialect}{'pg'[quality]}{letter}"
        for letter in rng.sample("abcdefghijklmnop", 8)
    )
    return doc_id, text, "en", f"{source}{quality}" if source else "mixed", len(text)


def test_fit_logistic_recovers_true_weights():
    features = np.random.default_rng(0).normal(size=(500, 2))
    assert fit_logistic(
        features, sigmoid(1 + features @ [2, -3]), 1e-9
    ) == pytest.approx([1, 2, -3], abs=1e-3)


def test_pseudo_labels_propagate_between_views(spark):
    groups = [
        ("old", "known"),
        ("new", "known"),
        ("old", "fresh"),
        ("new", None),
        ("odd", "fresh"),
    ]
    records = [
        make_document(100 * group + n, *groups[group])
        for group in range(5)
        for n in range(100 if group < 3 else 20)
    ]
    docs_df = table(spark, records, DOCUMENTS)
    labels_df = table(spark, [(n, n % 2, 0) for n in range(100)], LABELS)

    def compute_accuracies(rounds):
        predictions = collect_dicts(
            classify(docs_df, labels_df, CoTrainingConfig(rounds=rounds, growth=600))
        )
        eval_groups = (
            [row for row in predictions if row["doc_id"] // 100 == group]
            for group in (3, 4)
        )
        return [
            np.mean([row["keep"] == row["doc_id"] % 2 for row in group_rows])
            for group_rows in eval_groups
        ]

    assert max(compute_accuracies(rounds=0)) < 0.8
    assert min(compute_accuracies(rounds=1)) > 0.95


def test_handles_edge_case_rows(spark, small_batches, at_any_size):
    records = [make_document(n, "old", None) for n in range(80)]
    long_record = (1001, " ".join([records[1][1]] * 30_000), "en", "mixed", -5)
    records += [
        records[2],
        records[3],
        long_record,
        *((None, text, None, None, None) for text in EDGE_CASE_TEXTS),
    ]
    docs_df = table(spark, records, DOCUMENTS).withColumns(
        {name: lit("mine") for name in ("keep", "labels", "quality")}
    )
    labels = [(n, n % 2, None) for n in range(60)] + [
        (None, 1, 1),
        (0, None, 0),
        (4, 1, 0),
        (999, 0, 0),
    ]
    accepted_df = filter_accepted(
        docs_df,
        table(spark, labels, LABELS),
        CoTrainingConfig(max_labelled=50, rounds=1),
    )
    assert accepted_df.columns == docs_df.columns
    ids = sorted(
        row["doc_id"]
        for row in collect_dicts(accepted_df)
        if row["doc_id"] not in (None, 1001)
    )
    assert ids == sorted([3, *range(1, 80, 2)])


def test_handles_empty_inputs(spark):
    docs_df = table(spark, [make_document(1, "old", None)], DOCUMENTS)
    labels_df = table(spark, [(1, 0, 0)], LABELS)
    assert rows(classify(docs_df, labels_df.limit(0))) == [(1, True, 0.5, 0.5, 0.5)]
    assert classify(docs_df.limit(0), labels_df).count() == 0


def test_held_out_accuracy_and_calibration_on_sample_data(spark, sample_dir):
    docs_df, labels_df = (
        read_corpus_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    scores = {
        row["doc_id"]: row
        for row in collect_dicts(
            classify(docs_df, labels_df.where("doc_id % 3 != 0"), jobs.QUALITY)
        )
    }
    assert len(scores) == docs_df.count()
    held_out = [
        row for row in read_records(sample_dir, "labels") if row["doc_id"] % 3 == 0
    ]
    for target in jobs.QUALITY.wanted:
        errors = np.array(
            [scores[row["doc_id"]][f"{target}_score"] - row[target] for row in held_out]
        )
        assert np.mean(np.abs(errors) < 0.5) >= 0.95 and np.mean(errors**2) < 0.04
