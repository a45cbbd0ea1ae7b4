"""Approximate nearest neighbour search with one HNSW graph per shard.

Vectors are hash-partitioned by id into shards of bounded size, so clustered vectors cannot cause skew.
Each block of queries is searched against every shard, and the per-shard top-k results are merged.

Shards are assigned to partitions directly by shard id. They are small but CPU-intensive, so hash partitioning them,
or coalescing small partitions as adaptive query execution does, would leave cores idle.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from langcensus.llm import arrays
from langcensus.llm.frames import map_batches, shard_count
from langcensus.llm.small_world import LOCKSTEP_BATCH_SIZE, Beam, SmallWorldGraph
from langcensus.llm.vectors import (
    as_matrix,
    is_valid_embedding,
    compute_embedding_stats,
)
from langcensus.operators.lineage import checkpoint
from langcensus.session import pickle_module_by_value

pickle_module_by_value(__name__)

QUERY_BLOCK_ROWS = 16_384

_INDEX = "shard int, degree long, ids array<long>, id_counts array<long>, vectors array<double>, neighbours array<int>"


def build_index(
    vectors: DataFrame, degree: int = 16, breadth: int = 64, shard_rows: int = 16_384
) -> DataFrame:
    """Index each ``embedding`` by ``vec_id``. The result has one row of flat arrays per shard and can be saved.

    Each node has about ``degree`` neighbours per layer (up to twice that in the base layer), selected from ``breadth``
    candidates. Identical vectors within a shard share one node, and duplicate rows are counted once.

    Rows are skipped if their id is null, or if their vector is null, all zeros, has a null or non-finite component,
    or does not have the most common dimension. Other columns are ignored. Empty input produces an empty index.
    """
    if degree < 2:
        raise ValueError("degree must be at least 2")
    stats = compute_embedding_stats(vectors)
    num_shards = shard_count(vectors.sparkSession, stats.vectors, shard_rows)
    sharded_df = _filter_valid_vectors(vectors, stats.dimensions).withColumn(
        "shard", _hash_partition_by_id(num_shards)
    )
    shard_groups = sharded_df.repartitionById(num_shards, "shard").groupBy("shard")
    return checkpoint(
        shard_groups.applyInArrow(
            lambda rows: _build_shard(rows, degree, breadth), _INDEX
        )
    )


def search_index(
    index: DataFrame, queries: DataFrame, k: int = 10, breadth: int = 160
) -> DataFrame:
    """Return the approximate ``k`` nearest neighbours of each query.

    The output columns are ``query_id``, ``rank``, ``vec_id`` and ``score`` (Euclidean distance).

    ``queries`` must have ``vec_id`` and ``embedding`` columns; invalid rows are skipped, as in ``build_index``. A query
    never matches its own id, ties are broken by the smaller id, and an id with several vectors is scored by the
    nearest one. A larger ``breadth`` improves recall but takes longer.
    """
    return _search_and_merge_shards(
        index,
        queries,
        k,
        lambda graph, points: graph.search(points, max(breadth, k + 1)),
    )


def measure_recall(
    index: DataFrame, queries: DataFrame, k: int = 10, breadth: int = 160
) -> float | None:
    """Return recall@k of ``search_index`` against brute-force search, or None if there are no true neighbours."""
    approx_df = search_index(index, queries, k, breadth).select(
        "query_id", "vec_id", lit(1).alias("found")
    )
    exact_df = _search_and_merge_shards(index, queries, k, _brute_force_search).join(
        approx_df, ["query_id", "vec_id"], "left"
    )
    return exact_df.agg(avg(coalesce("found", lit(0)))).first()[0]


def _hash_partition_by_id(num_partitions: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(num_partitions)).cast("int")


def _filter_valid_vectors(vectors: DataFrame, dimensions: int) -> DataFrame:
    valid_df = vectors.where(col("vec_id").isNotNull() & is_valid_embedding(dimensions))
    return valid_df.select(col("vec_id").cast("long"), "embedding")


def _build_shard(rows: pa.Table, degree: int, breadth: int) -> pa.Table:
    ids = rows["vec_id"].to_numpy()
    vectors, vector_idx = np.unique(
        as_matrix(rows["embedding"]), axis=0, return_inverse=True
    )
    permutation = np.random.default_rng(0).permutation(len(vectors))
    node_idx, ids = np.unique(
        [np.argsort(permutation)[vector_idx.ravel()], ids], axis=1
    )
    graph = SmallWorldGraph(vectors[permutation], degree)
    graph.build(breadth)
    flat_arrays = {"ids": ids, "id_counts": np.bincount(node_idx)}
    flat_arrays |= {"vectors": graph.vectors.ravel(), "neighbours": graph.neighbours}
    list_columns = {
        name: arrays.as_lists(values, [len(values)])
        for name, values in flat_arrays.items()
    }
    return pa.table({"shard": rows["shard"][:1], "degree": [degree], **list_columns})


def _brute_force_search(graph: SmallWorldGraph, points: np.ndarray) -> Beam:
    distances = np.array(
        [np.sum((graph.vectors - point) ** 2, axis=1) for point in points]
    )
    return np.broadcast_to(np.arange(len(graph.vectors)), distances.shape), distances


def _search_and_merge_shards(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    search_fn: Callable[[SmallWorldGraph, np.ndarray], Beam],
) -> DataFrame:
    max_shard, dimensions = index.selectExpr(
        "max(shard)", "max(size(vectors) DIV size(id_counts))"
    ).first()
    queries = _filter_valid_vectors(queries, dimensions or 0).distinct()
    num_shards = (max_shard or 0) + 1
    num_blocks = max(1, math.ceil(queries.count() / QUERY_BLOCK_ROWS))
    query_blocks = queries.groupBy(_hash_partition_by_id(num_blocks).alias("block"))
    query_blocks = query_blocks.agg(
        collect_list(struct("vec_id", "embedding")).alias("queries")
    )
    query_blocks = query_blocks.withColumn(
        "shard", explode(sequence(lit(0), lit(num_shards - 1)))
    )

    def search_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for row in batch.to_struct_array():
            ids, id_counts, vectors, neighbours = (
                row[name].values.to_numpy()
                for name in ("ids", "id_counts", "vectors", "neighbours")
            )
            graph = SmallWorldGraph(
                vectors.reshape(len(id_counts), -1), row["degree"].as_py(), neighbours
            )
            block = row["queries"].values
            for start in range(0, len(block), LOCKSTEP_BATCH_SIZE):
                query_batch = block[start : start + LOCKSTEP_BATCH_SIZE]
                beam = search_fn(graph, as_matrix(query_batch.field("embedding")))
                yield _top_k_ids(
                    query_batch.field("vec_id").to_numpy(), beam, ids, id_counts, k
                )

    # A sort-merge join buffers its right side: each graph is shuffled and buffered once, and query blocks are streamed.
    joined_df = query_blocks.repartitionById(num_shards, "shard").join(
        index.repartitionById(num_shards, "shard").hint("merge"), "shard"
    )
    candidates_df = map_batches(
        joined_df, search_batch, "query_id long, vec_id long, score double"
    )
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return candidates_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).where(col("rank") <= k)


def _top_k_ids(
    query_ids: np.ndarray, beam: Beam, ids: np.ndarray, id_counts: np.ndarray, k: int
) -> pa.RecordBatch:
    """Return the top ``k`` ids per query. Each node's ids are sorted, so only its first ``k + 1`` can qualify."""
    nodes, distances = beam
    query_idx, beam_idx = np.nonzero(nodes >= 0)
    node_idx = nodes[query_idx, beam_idx]
    counts = np.minimum(id_counts[node_idx], k + 1)
    candidates = pd.DataFrame(
        {
            "query_id": np.repeat(query_ids[query_idx], counts),
            "vec_id": ids[
                arrays.concat_ranges(
                    arrays.lengths_to_offsets(id_counts)[node_idx], counts
                )
            ],
            "score": np.repeat(np.sqrt(distances[query_idx, beam_idx]), counts),
        }
    )
    candidates = candidates[candidates["query_id"] != candidates["vec_id"]].sort_values(
        ["score", "vec_id"]
    )
    top_k = (
        candidates.drop_duplicates(["query_id", "vec_id"]).groupby("query_id").head(k)
    )
    return pa.RecordBatch.from_pandas(top_k, preserve_index=False)
