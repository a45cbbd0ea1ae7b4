"""Tests for suffix array construction and substring deduplication against brute-force references."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from langcensus.llm import jobs, repeats
from langcensus.llm.difference_cover import suffix_array
from langcensus.llm.frames import KEY
from langcensus.llm.repeats import remove_repeats
from tests.llm.corpus import EDGE_CASE_TEXTS, apply_random_edits, generate_text, table
from tests.support import assert_rows_equal, collect_dicts, read_records


def brute_force_repeats(records, width):
    seen = set()
    for doc_id, text in sorted(
        records, key=lambda record: (record[0] is None, record[0])
    ):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if data[start : start + width] in seen:
                duplicate_mask[start : start + width] = b"\1" * width
            seen.add(data[start : start + width])
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"\1+", duplicate_mask)
        ]
        yield doc_id, bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        ), spans


def make_corpus():
    passage = generate_text("passage", 60)
    line = generate_text("line", 12)
    texts = [
        *EDGE_CASE_TEXTS,
        "ab" * 900,
        "xy " * 40 + "z" + "xy " * 200,
        passage[:99],
        passage[:100],
        "é" * 120,
    ]
    texts += [
        f"{generate_text(n, 30)} {passage} {generate_text(-n, 9)}" for n in range(1, 9)
    ]
    texts += [apply_random_edits(passage, n, 2) for n in range(12)] + [passage] * 15
    texts += [
        f"{line}\n{generate_text(n % 9, 4)} {generate_text(n, 20)}"
        for n in range(100, 130)
    ]
    return list(zip(random.Random(0).sample(range(-50, 5000), len(texts)), texts))


@given(
    st.lists(st.sampled_from([0, 1, 2]), max_size=90)
    | st.lists(st.sampled_from([0, 7, 2**30]), max_size=40)
)
def test_suffixes_are_sorted(symbols):
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert suffix_array(np.array(symbols, np.int64)).tolist() == expected


@pytest.mark.parametrize(
    ("width", "hot"), [(100, 10_000), (100, 3), (13, 20), (1, 50), (700, 5)]
)
def test_repeats_match_brute_force(spark, small_batches, width, hot):
    assert_rows_equal(
        remove_repeats(table(spark, make_corpus()), width, hot_anchor_count=hot),
        brute_force_repeats(make_corpus(), width),
    )


def test_large_table_plan_matches_brute_force(spark, as_if_huge):
    assert_rows_equal(
        remove_repeats(table(spark, make_corpus()), hot_anchor_count=4),
        brute_force_repeats(make_corpus(), 100),
    )


def test_deduplicates_hot_anchor_pieces_before_sharding_windows():
    num_copies = 5000
    piece = {"start": 0, "windows": 41, "anchor": None}
    columns = {
        "doc_id": range(num_copies),
        KEY: range(num_copies),
        "text": [generate_text(0, 40)[:140]] * num_copies,
    }
    piece_list_type = pa.list_(
        pa.struct({"start": pa.int32(), "windows": pa.int32(), "anchor": pa.int64()})
    )
    batch = pa.record_batch(
        columns | {repeats._SHARED: pa.array([[piece]] * num_copies, piece_list_type)}
    )
    sharded = pa.Table.from_batches(
        list(repeats._extract_pieces(batch, width=100, shards=8))
    )
    assert (
        sharded["start"].to_pylist() == list(range(41))
        and len(sharded["shard"].unique()) > 4
    )


def test_deduplication_across_batches_keeps_earliest_occurrence():
    def make_batch(doc_id):
        return pa.record_batch(
            {"doc_id": [doc_id], "key": [doc_id], "start": [0], "bytes": [b"piece"]}
        )

    assert repeats._deduplicate_batches(map(make_batch, [7, 9, 3, 8])).to_batches() == [
        make_batch(3)
    ]


def test_scans_long_texts_without_truncation(spark):
    suffix = generate_text("ending", 40)
    records = [
        (1, f"{generate_text(1, 150_000)} {suffix}"),
        (2, "a" * 1_000_000 + suffix),
    ]
    assert_rows_equal(
        remove_repeats(table(spark, records)), brute_force_repeats(records, 100)
    )


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark):
    first = generate_text(1, 40)
    second = generate_text(2, 40)
    result_df = remove_repeats(
        table(spark, [(None, first), (5, first), (5, first), (5, second)])
    )
    expected = [
        (None, b""),
        (5, first.encode()),
        (5, first.encode()),
        (5, second.encode()),
    ]
    assert_rows_equal(result_df.select("doc_id", "kept"), expected)


def test_whole_characters_option_preserves_valid_utf8(spark):
    passage = generate_text(3, 30)
    docs_df = table(spark, [(1, f"é{passage}é"), (2, f"a©{passage}èb")])
    deduplicated_texts = {
        row["doc_id"]: row["kept"].decode()
        for row in collect_dicts(remove_repeats(docs_df, whole_characters=True))
    }
    assert deduplicated_texts == {1: f"é{passage}é", 2: "ab"}


def test_preserves_extra_columns_and_handles_empty_input(spark):
    extra_columns = {
        name: lit("mine") for name in ("start", "shard", "key", "anchor", "a.b", "kept")
    }
    (row,) = collect_dicts(
        remove_repeats(table(spark, [(1, "text")]).withColumns(extra_columns))
    )
    assert row == dict.fromkeys(extra_columns, "mine") | {
        "doc_id": 1,
        "kept": b"text",
        "removed": [],
    }
    assert remove_repeats(table(spark, [])).count() == 0


def test_job_on_sample_data(spark, small_dir):
    records = [
        (row["doc_id"], row["text"]) for row in read_records(small_dir, "documents")
    ]
    sizes = {doc_id: len(text.encode()) for doc_id, text in records}
    expected = (
        (
            doc_id,
            sizes[doc_id],
            sizes[doc_id] - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, retained_bytes, spans in brute_force_repeats(records, 100)
    )
    assert_rows_equal(jobs.measure_repeated_passages(spark, small_dir), expected)
