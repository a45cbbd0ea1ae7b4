"""Tests for the small-world graph and sharded search against exact nearest neighbours."""

import numpy as np
import pytest
from pyspark.sql.functions import lit, spark_partition_id

from langcensus.llm import jobs, neighbours
from langcensus.llm.neighbours import build_index, measure_recall, search_index
from langcensus.llm.small_world import SmallWorldGraph
from tests.llm.corpus import EDGE_CASE_VECTORS, VECTOR_SCHEMA, table
from tests.support import assert_rows_equal, collect_dicts, read_records


@pytest.mark.parametrize("spread", [0, 30], ids=["uniform", "tight clusters"])
def test_graph_search_meets_recall_target(spread):
    rng = np.random.default_rng(0)
    points = (
        rng.normal(size=(3100, 32))
        + spread * rng.normal(size=(12, 32))[rng.integers(12, size=3100)]
    )
    graph = SmallWorldGraph(points[:3000], degree=16)
    queries = points[3000:]
    graph.build(breadth=64)
    assert [len(layer) for layer in graph.layers] == [3000, 187, 11]
    assert all(
        len(set(row[row >= 0]) - {node}) == np.sum(row >= 0)
        for node, row in enumerate(graph.layers[0])
    )
    exact = [
        np.argsort(np.linalg.norm(graph.vectors - query, axis=1))[:10]
        for query in queries
    ]
    approximate, _ = graph.search(queries, breadth=50)
    assert (
        np.mean(
            [
                np.isin(expected, nodes[:10])
                for expected, nodes in zip(exact, approximate)
            ]
        )
        >= 0.93
    )


def test_handles_ties_duplicates_and_edge_case_rows(spark):
    records = [(n, [1.0, 0.0]) for n in range(300)] + [
        (-1, [4.0, 4.0]),
        (-1, [4.0, 4.0]),
        (-2, [4.0, 5.0]),
    ]
    records += [
        (None, [4.0, 4.0]),
        (-2, [4.0, 6.0]),
        *enumerate(EDGE_CASE_VECTORS, 1000),
    ]
    vectors_df = table(spark, records, VECTOR_SCHEMA).withColumns(
        {"shard": lit("mine"), "score": lit("mine")}
    )
    result_df = search_index(
        build_index(vectors_df),
        vectors_df.where("vec_id IN (1, -1) OR vec_id >= 1000"),
        k=3,
    )
    expected = [
        (1, 1, 0, 0.0),
        (1, 2, 2, 0.0),
        (1, 3, 3, 0.0),
        (-1, 1, -2, 1.0),
        (-1, 2, 0, 5.0),
        (-1, 3, 1, 5.0),
    ]
    assert_rows_equal(result_df, expected)


def test_handles_fewer_than_k_candidates(spark):
    vectors_df = table(spark, [(0, [3e38, 0.0]), (1, [-3e38, 0.0])], VECTOR_SCHEMA)
    assert_rows_equal(
        search_index(build_index(vectors_df), vectors_df.limit(1)),
        [(0, 1, 1, 2 * float(np.float32(3e38)))],
    )
    assert search_index(build_index(vectors_df.limit(0)), vectors_df).count() == 0


def test_recall_increases_with_search_breadth(spark, sample_dir):
    vectors_df = spark.read.parquet(f"{sample_dir}/embeddings.parquet")
    index_df = build_index(vectors_df, degree=3)
    assert (
        measure_recall(index_df, vectors_df, k=1, breadth=1)
        < 0.9
        <= measure_recall(index_df, vectors_df, k=1)
    )


def test_builds_one_shard_per_partition(spark, sample_dir):
    index_df = build_index(spark.read.parquet(f"{sample_dir}/embeddings.parquet"))
    shard_partitions_df = index_df.select("shard", spark_partition_id())
    assert_rows_equal(
        shard_partitions_df,
        [(shard, shard) for shard in range(spark.sparkContext.defaultParallelism)],
    )


def test_reloaded_index_returns_same_results_with_smaller_query_blocks(
    spark, sample_dir, tmp_path, monkeypatch
):
    vectors_df = spark.read.parquet(f"{sample_dir}/embeddings.parquet")
    index_df = build_index(vectors_df)
    queries_df = vectors_df.where("vec_id % 10 = 0")
    expected = [tuple(row) for row in search_index(index_df, queries_df).collect()]
    index_df.write.parquet(str(tmp_path / "index"))
    monkeypatch.setattr(neighbours, "QUERY_BLOCK_ROWS", 7)
    assert_rows_equal(
        search_index(spark.read.parquet(str(tmp_path / "index")), queries_df), expected
    )


def test_job_on_sample_data(spark, sample_dir):
    points = {
        row["vec_id"]: np.array(row["embedding"])
        for row in read_records(sample_dir, "embeddings")
    }
    result, exact_pairs = (
        collect_dicts(jobs.find_nearest_vectors(spark, sample_dir)),
        set(),
    )
    for query_id in filter(lambda vec_id: vec_id % 100 == 0, points):
        nearest = sorted(
            (np.linalg.norm(point - points[query_id]), vec_id)
            for vec_id, point in points.items()
        )
        exact_pairs |= {(query_id, vec_id) for _, vec_id in nearest[1:11]}
    assert len(result) == len(exact_pairs)
    assert (
        np.mean([(row["query_id"], row["vec_id"]) in exact_pairs for row in result])
        >= 0.9
    )
    for row in result:
        assert row["score"] == pytest.approx(
            np.linalg.norm(points[row["query_id"]] - points[row["vec_id"]]), rel=1e-12
        )
