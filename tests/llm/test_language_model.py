"""Tests for the suffix tree language model against a dictionary-based reference implementation."""

import math
import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit

from langcensus.llm import jobs
from langcensus.llm.language_model import score_texts, train_suffix_tree
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, table, tokenize_words
from tests.support import collect_dicts, rows, read_records

END = " "


class ReferenceTreeModel:
    def __init__(self, texts, depth=4, min_divergence=0.01):
        self.depth = depth
        self.counts = defaultdict(Counter)
        for text in texts:
            for history, token in self.events(text):
                for start in range(len(history) + 1):
                    self.counts[history[start:]][token] += 1
        self.totals = Counter(
            {context: counts.total() for context, counts in self.counts.items()}
        )
        significant_contexts = [
            context
            for context in self.totals
            if context and self.divergence(context) >= min_divergence
        ]
        self.retained = {()} | {
            context[start:]
            for context in significant_contexts
            for start in range(len(context))
        }

    def events(self, text):
        tokens = [END, *tokenize_words(text), END]
        return [
            (tuple(tokens[max(0, pos - self.depth) : pos]), tokens[pos])
            for pos in range(1, len(tokens))
        ]

    def probability(self, context, token, held_out_count=0):
        counts = self.counts[context]
        total = self.totals[context]
        if not context:
            return (counts[token] - held_out_count + 0.1) / (
                total + 0.1 * (len(counts) + 1)
            )
        backoff_mass = len(counts) * self.probability(
            context[1:], token, held_out_count
        )
        return (max(counts[token] - 1 - held_out_count, 0) + backoff_mass) / total

    def divergence(self, context):
        weighted_log_ratios = (
            count
            * math.log2(
                self.probability(context, token, 1)
                / self.probability(context[1:], token, 1)
            )
            for token, count in self.counts[context].items()
        )
        return sum(weighted_log_ratios) / self.totals[context]

    def state(self, history):
        return history if history in self.retained else self.state(history[1:])

    def score(self, text):
        events = self.events(text)
        return (
            len(events),
            sum(token in self.counts[()] for _, token in events),
            math.fsum(math.log10(self.probability((), token)) for _, token in events),
            math.fsum(
                math.log10(self.probability(self.state(history), token))
                for history, token in events
            ),
        )


def patterned(seed):
    """Generate text where the word after "b" depends on the word before "b", mixed with random filler."""
    rng = random.Random(seed)
    return " ".join(
        rng.choice(["a b c", "x b y", generate_text(rng.random(), 2, 6)])
        for _ in range(30)
    )


def assert_scores(result, records, reference):
    expected = rows((doc_id, *reference.score(text)) for doc_id, text in records)
    assert rows(result) == [
        (*row[:3], *(pytest.approx(score, rel=1e-9) for score in row[3:]))
        for row in expected
    ]


def test_scores_match_reference_model(spark, small_batches, at_any_size):
    train_records = list(
        enumerate([*map(patterned, range(60)), *EDGE_CASE_TEXTS, "hot " * 4000])
    )
    eval_records = [
        *train_records,
        train_records[0],
        (0, "a b y"),
        (None, "x b y unseen"),
        (None, None),
        (99, patterned(99)),
    ]
    model = train_suffix_tree(table(spark, train_records), depth=3, trunk_share=0.004)
    reference = ReferenceTreeModel([text for _, text in train_records], depth=3)
    assert model.count_retained() == len(reference.retained)
    assert {("a", "b"), ("x", "b")} <= reference.retained and (
        "c",
        "a",
        "b",
    ) not in reference.retained
    extra_columns = {name: lit("mine") for name in ("score", "shard", "tokens", "lane")}
    assert_scores(
        score_texts(table(spark, eval_records).withColumns(extra_columns), model),
        eval_records,
        reference,
    )


def test_learns_rare_phrase_from_large_corpus(spark):
    phrases = ["ruby key opens north", "jade key opens south"]
    texts = ["filler " * 400_000, *phrases * 3]
    model = train_suffix_tree(table(spark, list(enumerate(texts))))
    reference = ReferenceTreeModel(texts)
    assert ("ruby", "key", "opens") in reference.retained
    eval_records = list(enumerate([*phrases, "ruby key opens south"]))
    assert_scores(
        score_texts(table(spark, eval_records), model), eval_records, reference
    )
    assert len(model.states) < model.count_retained() == len(reference.retained)


@pytest.mark.parametrize("trunk_share", [0.02, 1.0])
def test_results_are_independent_of_trunk_share(spark, trunk_share):
    texts = [
        *map(patterned, range(30)),
        *[generate_text(7, 40, 500)] * 3,
        *[generate_text(8, 40, 500)] * 2,
        "",
        "a",
    ]
    model = train_suffix_tree(
        table(spark, list(enumerate(texts))), trunk_share=trunk_share
    )
    reference = ReferenceTreeModel(texts)
    assert model.count_retained() == len(reference.retained)
    eval_records = list(enumerate([*texts, patterned(99), "unseen a b"]))
    assert_scores(
        score_texts(table(spark, eval_records), model), eval_records, reference
    )


def test_probabilities_sum_to_one_for_each_state():
    reference = ReferenceTreeModel(map(patterned, range(20)))
    for state in reference.retained:
        assert sum(
            reference.probability(state, token)
            for token in [*reference.counts[()], "unseen"]
        ) == pytest.approx(1)


def test_scores_long_text_without_truncation(spark):
    records = [(1, generate_text(1, 120_000, 30))]
    docs_df = table(spark, records)
    assert_scores(
        score_texts(docs_df, train_suffix_tree(docs_df, depth=2)),
        records,
        ReferenceTreeModel([records[0][1]], depth=2),
    )


def test_handles_empty_inputs(spark):
    empty_df = table(spark, [])
    single_doc_df = table(spark, [(1, "a b")])
    assert rows(score_texts(single_doc_df, train_suffix_tree(empty_df))) == [
        (1, 3, 0, 0.0, 0.0)
    ]
    assert score_texts(empty_df, train_suffix_tree(single_doc_df)).count() == 0


def test_job_outperforms_unigram_baseline_on_held_out_documents(spark, small_dir):
    records = [
        (row["doc_id"], row["text"]) for row in read_records(small_dir, "documents")
    ]
    held_out_ids = {
        doc_id for doc_id, _ in records if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    reference = ReferenceTreeModel(
        text for doc_id, text in records if doc_id not in held_out_ids
    )
    result = jobs.score_documents(spark, small_dir).toArrow()
    assert_scores(result.drop_columns(["held_out", "train_tokens"]), records, reference)
    assert set(result["train_tokens"].to_pylist()) == {reference.totals[()]}
    held_out_rows = [row for row in collect_dicts(result) if row["held_out"]]
    assert {row["doc_id"] for row in held_out_rows} == held_out_ids
    assert sum(row["score"] for row in held_out_rows) > sum(
        row["base_score"] for row in held_out_rows
    )
