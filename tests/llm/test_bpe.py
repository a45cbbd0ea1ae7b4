"""Tests for prefix-table BPE, using tiktoken as the reference implementation."""

import hashlib
import os
import random
import struct
from functools import cache

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from langcensus.llm import bpe, jobs
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, table
from tests.support import assert_rows_equal, collect_dicts, read_records

TEXTS = st.text() | st.text("ab ehinst'\n\t01.=é\x1c\x85\xa0🙂", max_size=80)


@cache
def both(name=bpe.DEFAULT_RANKS):
    tokenizer = bpe.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], name))
    ranks = {token: rank for rank, token in enumerate(tokenizer.tokens)}
    return (
        tokenizer,
        tiktoken.Encoding(
            name, pat_str=tokenizer.pattern, mergeable_ranks=ranks, special_tokens={}
        ).encode_ordinary,
    )


def pack_token_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


@pytest.mark.parametrize("name", [bpe.DEFAULT_RANKS, "byte_bpe_multi_50k.tiktoken"])
@settings(deadline=None, max_examples=300, derandomize=True)
@given(st.lists(TEXTS, max_size=4))
def test_token_ids_match_tiktoken(name, texts):
    tokenizer, reference_encode = both(name)
    assert tokenizer.encode_all(texts).to_pylist() == list(map(reference_encode, texts))


def test_prefix_table_encodes_every_prefix():
    tokenizer, reference_encode = both()
    word = "".join(random.Random(0).choices("aaeinst", k=300))
    prefix_table = tokenizer.table(word)
    assert all(
        tokenizer.ids(prefix_table[:end]) == reference_encode(word[:end])
        for end in range(len(word) + 1)
    )


@settings(deadline=None, derandomize=True)
@given(TEXTS, TEXTS, TEXTS, TEXTS)
def test_incremental_edits_and_appends_match_tiktoken(prefix, old, new, suffix):
    tokenizer, reference_encode = both()
    old_text = prefix + old + suffix
    text = prefix + new + suffix
    assert tokenizer.ids(
        tokenizer.table(text, old_text, tokenizer.table(old_text))
    ) == reference_encode(text)


def test_reencodes_only_edited_region(monkeypatch):
    tokenizer, _ = both()
    old_text = f"{generate_text(1, 500)} old {generate_text(2, 500)} " + "long" * 500
    old_table = tokenizer.table(old_text)
    calls = []
    original_advance = tokenizer._advance
    monkeypatch.setattr(
        tokenizer, "_advance", lambda tail: calls.append(tail) or original_advance(tail)
    )
    tokenizer.table(old_text.replace(" old ", " brand new "), old_text, old_table)
    tokenizer.table(old_text + "er", old_text, old_table)
    assert len(calls) <= len(" brand new") + len("er")


def test_rejects_vocabulary_with_token_unreachable_by_merges():
    with pytest.raises(ValueError, match="no merge"):
        bpe.Tokenizer(
            [bytes([byte]) for byte in range(256)] + [b"abc"], bpe.SPLIT_PATTERN
        )


def test_edge_case_rows_round_trip(spark, small_batches):
    tokenizer, reference_encode = both()
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|>",
        "a" * 20_000,
        generate_text(0, 100_000),
        "same",
        "same",
    ]
    docs_df = table(spark, [(None, text) for text in texts]).withColumns(
        {"token_ids": lit(1), "ids": lit("mine")}
    )
    expected = [
        (None, "mine", reference_encode(text or ""), (text or "").encode())
        for text in texts
    ]
    assert_rows_equal(bpe.decode(bpe.encode(docs_df, tokenizer), tokenizer), expected)
    assert bpe.decode(bpe.encode(table(spark, []), tokenizer), tokenizer).count() == 0


def test_unknown_ids_decode_to_null(spark):
    encoded_df = table(
        spark,
        [(1, [64]), (2, [64, 10**6]), (3, [None]), (4, None)],
        "doc_id long, token_ids array<int>",
    )
    assert_rows_equal(
        bpe.decode(encoded_df, both()[0]).drop("token_ids"),
        [(1, b"a"), (2, None), (3, None), (4, b"")],
    )


def test_incrementally_encodes_revised_documents(spark):
    tokenizer, reference_encode = both()
    revisions = [
        ("new text", None, None),
        ("the walking cats", "the walk", tokenizer.table("the walk")),
        (None, "x", [87]),
    ]
    docs_df = table(
        spark, revisions, "text string, old_text string, old_last_tokens array<int>"
    )
    for row in collect_dicts(bpe.encode_incremental(docs_df, tokenizer)):
        text = row["text"] or ""
        assert (row["token_ids"], row["last_tokens"]) == (
            reference_encode(text),
            tokenizer.table(text),
        )


def test_job_on_sample_data(spark, small_dir):
    def build_expected_row(doc_id, text):
        ids = both()[1](text)
        return (
            doc_id,
            len(ids),
            hashlib.sha256(pack_token_ids(ids)).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    expected = [
        build_expected_row(row["doc_id"], row["text"])
        for row in read_records(small_dir, "documents")
    ]
    assert_rows_equal(jobs.encode_and_decode_documents(spark, small_dir), expected)
