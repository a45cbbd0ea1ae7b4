"""Tests for source mixing.

Targets are checked against hand-computed values, the flow allocation against brute force,
and the sampled documents against that allocation.
"""

import itertools
import random
from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from langcensus.llm import jobs
from langcensus.llm.mixing import (
    mix_sources,
    cyclic_weights,
    allocate_words,
    source_targets,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, table, tokenize_words
from tests.support import collect_dicts, rows, read_records


def test_redistributes_shortfall_from_small_sources():
    targets = source_targets(
        {"a": 10, "b": 100, "c": 890, "d": 5},
        {"a": 5, "b": 2, "c": 1},
        Fraction(1000),
        3,
    )
    assert targets == {"a": 30, "b": 300, "c": 670, "d": 0}


@settings(deadline=None, max_examples=40)
@given(
    st.tuples(*[st.sampled_from([1, 2, 4])] * 3), st.integers(0, 9), st.integers(0, 9)
)
def test_allocation_maximizes_flow_and_minimizes_repetition(sizes, quota_a, quota_b):
    def score_allocation(only_a, shared_a, shared_b, only_b):
        allocated = only_a, shared_a + shared_b, only_b
        is_feasible = only_a + shared_a <= quota_a and shared_b + only_b <= quota_b
        is_feasible = is_feasible and all(
            words <= 3 * size for words, size in zip(allocated, sizes)
        )
        return (
            is_feasible,
            sum(allocated),
            -sum(words * (words + 1) / size for words, size in zip(allocated, sizes)),
        )

    flows = allocate_words(
        dict(zip([("a",), ("a", "b"), ("b",)], sizes)), {"a": quota_a, "b": quota_b}, 3
    )
    candidates = itertools.product(*[range(quota_a + 1)] * 2, *[range(quota_b + 1)] * 2)
    assert score_allocation(
        *(flow.get(source, 0) for pattern, flow in flows.items() for source in pattern)
    ) == max(itertools.starmap(score_allocation, candidates))


def test_overlapping_sources_meet_targets_regardless_of_partitioning(spark):
    rng = random.Random(0)
    tag_lists = [["web"]] * 6 + [
        ["web", "news"],
        ["news", "web", "news"],
        ["news"],
        [None],
        None,
    ]
    records = [(n, rng.choice(tag_lists), rng.randrange(30)) for n in range(3000)]
    docs_df = table(spark, records, "doc_id long, tags array<string>, words long")

    def build_mix(df, seed=0):
        columns = {
            "sources": col("tags"),
            "size": col("words"),
            "identity": col("doc_id"),
        }
        return mix_sources(df, {"web": 3, "news": 5, None: 2}, seed=seed, **columns)

    mix, sampled_words = build_mix(docs_df), Counter()
    sampled_docs = mix.documents.toArrow()
    for row in collect_dicts(sampled_docs):
        assert 0 <= row["copies"] <= 3
        for credit in row["credits"]:
            assert credit["source"] in row["tags"] and (
                credit["source"] != "web" or row["tags"] == ["web"]
            )
            sampled_words[credit["source"]] += credit["copies"] * row["words"]
    total = sum(words for _, _, words in records)
    assert sampled_words == pytest.approx(
        {"web": 0.3 * total, "news": 0.5 * total, None: 0.2 * total}, abs=30
    )
    assert all(
        row["routed"] == round(row["target"]) for row in collect_dicts(mix.sources)
    )
    assert (
        rows(build_mix(docs_df.repartition(5)).documents)
        == rows(sampled_docs)
        != rows(build_mix(docs_df, seed=1).documents)
    )
    assert mix.repeated().count() == sum(sampled_docs["copies"].to_pylist())


def test_handles_edge_case_rows(spark):
    records = [(None, text, None) for text in EDGE_CASE_TEXTS] + [
        (1, "w " * 300_000, "long"),
        (2, None, "empty"),
    ]
    docs_df = table(
        spark,
        records + [(3, "same row", "")] * 2,
        "doc_id long, text string, source string",
    )
    docs_df = docs_df.withColumns(
        {name: lit("mine") for name in ("size", "pattern", "draw", "copies")}
    )
    mix = mix_sources(docs_df, cyclic_weights(5, 2, 1))
    edge_case_size = sum(len(tokenize_words(text)) for text in EDGE_CASE_TEXTS)
    sizes = {
        row["source"]: (row["source_size"], row["target"])
        for row in collect_dicts(mix.sources)
    }
    remaining_budget = 299_992 - 2 * edge_case_size
    assert sizes == {
        "": (4, 12),
        "empty": (0, 0),
        "long": (300_000, remaining_budget),
        None: (edge_case_size, 3 * edge_case_size),
    }
    assert set(rows(mix.documents.select("source", "copies", "draw"))) == {
        (source, copies, "mine")
        for source, copies in [("", 3), ("empty", 0), ("long", 1), (None, 3)]
    }
    assert mix_sources(docs_df.limit(0), cyclic_weights(1)).repeated().count() == 0


def test_job_on_sample_data(spark, sample_dir):
    result = collect_dicts(jobs.mix_documents(spark, sample_dir))
    sizes = {
        row["doc_id"]: len(tokenize_words(row["text"]))
        for row in read_records(sample_dir, "documents")
    }
    assert {row["doc_id"]: row["size"] for row in result} == sizes
    targets = {row["source"]: row["target"] for row in result}
    assert sum(targets.values()) == pytest.approx(sum(sizes.values()))
    assert targets["src1"] == pytest.approx(2 * targets["src10"])
    for source, target in targets.items():
        source_rows = [row for row in result if row["source"] == source]
        assert {row["source_size"] for row in source_rows} == {
            sum(row["size"] for row in source_rows)
        }
        assert (
            abs(sum(row["taken"] for row in source_rows) - target)
            <= max(row["size"] for row in source_rows) / 2 + 1
        )
        assert all(row["taken"] <= 3 * row["size"] for row in source_rows)
