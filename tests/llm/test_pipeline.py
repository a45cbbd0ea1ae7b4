"""End-to-end pipeline tests on synthetic documents with injected duplicates and low-quality text."""

import random

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

import corpus_pipeline
from langcensus.llm import bpe
from langcensus.llm.tables import CORPUS_SCHEMAS, DOCUMENT_COLUMNS
from tests.llm.corpus import table
from tests.support import collect_dicts


def generate_sentence(seed, num_words=120):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghé", k=4)) for _ in range(num_words))


def write_corpus(spark, data_dir, texts, labels):
    documents = [
        (doc_id, text, None, "ab"[(doc_id or 0) % 2], len(text or ""))
        for doc_id, text in texts
    ]
    for name, records in {"documents": documents, "labels": labels}.items():
        pq.write_table(
            table(spark, records, CORPUS_SCHEMAS[name]).toArrow(),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean = {n: generate_sentence(n, 60 + 2 * n) for n in range(100)}
    low_quality = {
        n: generate_sentence(n).upper().replace(" ", "!! ") for n in range(100, 130)
    }
    duplicates = {
        200: clean[0],
        201: f"{clean[90]} more",
        202: f"{generate_sentence(202)}\n{clean[1]}",
    }
    labels = [(n, int(n in clean), 0) for n in range(0, 130, 2)]
    data_dir = write_corpus(
        spark,
        tmp_path,
        [*(clean | low_quality | duplicates).items(), (5, clean[5])],
        labels,
    )
    edge_cases = [
        (None, None, None, None, None),
        (300, "", None, None, 0),
        (301, generate_sentence(301, 50_000), None, None, 1),
    ]

    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        extra_columns = {
            column: lit("mine")
            for column in ("keep", "kept", "copies", "has_text", "n_tokens")
        }
        stage(spark, docs_df.withColumns(extra_columns), data_dir).write.parquet(
            f"{data_dir}/{name}"
        )
        docs_df = spark.read.parquet(f"{data_dir}/{name}")
        assert docs_df.columns == DOCUMENT_COLUMNS or name == "encoding"
        results[name] = collect_dicts(docs_df)
        if name == "quality":
            docs_df = docs_df.union(
                table(spark, edge_cases, CORPUS_SCHEMAS["documents"])
            )

    def get_stage_texts(stage_name):
        return sorted(
            ((row["doc_id"], row["text"]) for row in results[stage_name]), key=repr
        )

    distinct = clean | {doc_id: text for doc_id, text, *_ in edge_cases}
    assert get_stage_texts("quality") == sorted(
        [*(clean | duplicates).items(), (5, clean[5])], key=repr
    )
    assert get_stage_texts("near_duplicates") == sorted(
        (distinct | {202: duplicates[202]}).items(), key=repr
    )
    assert get_stage_texts("repeated_passages") == sorted(
        (distinct | {202: f"{generate_sentence(202)}\n"}).items(), key=repr
    )
    assert (
        set(get_stage_texts("mixing")) <= set(get_stage_texts("repeated_passages"))
        and get_stage_texts("mixing").count((0, clean[0])) == 3
    )
    vocabulary = bpe.read_tokenizer().tokens
    decoded = [
        b"".join(vocabulary[token_id] for token_id in row["token_ids"]).decode()
        for row in results["encoding"]
    ]
    assert sorted(decoded) == sorted(
        text or "" for _, text in get_stage_texts("mixing")
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], []))
    assert "token_ids" in result_df.columns and result_df.count() == 0
