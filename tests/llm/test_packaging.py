"""Tests that task code can be deserialized on executors that cannot import the package."""

import subprocess
import sys

from pyspark import cloudpickle

from langcensus.llm import (
    bpe,
    cotraining,
    extraction,
    grid_join,
    jaccard,
    language_model,
    neighbours,
    repeats,
    views,
)

TASK_CODE = [
    *[
        bpe.Tokenizer,
        cotraining._Model,
        cotraining.CoTrainingConfig(),
        views.text_view,
        extraction.main_text,
    ],
    *[grid_join._join_blocks, neighbours._build_shard, neighbours._top_k_ids],
    *[
        jaccard._fingerprint_sets,
        jaccard._route_shared_entries,
        jaccard._assemble_rows,
        jaccard._link_tile,
    ],
    *[
        language_model._count_successors,
        language_model._merge_successors,
        language_model._score_tokens,
    ],
    *[
        language_model._route_windows,
        language_model._request_anchor_probabilities,
        language_model._lookup_anchor_probabilities,
        language_model._score_windows,
    ],
    *[
        repeats._emit_anchor_occurrences,
        repeats._extract_pieces,
        repeats._earliest_windows,
        repeats._remove_repeated_spans,
    ],
]


def test_task_code_unpickles_without_package_installed():
    unpickle_script = "import pickle, sys; sys.modules['langcensus'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", unpickle_script],
        input=cloudpickle.dumps(TASK_CODE),
        check=True,
        timeout=60,
    )
