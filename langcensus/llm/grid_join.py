"""Near-duplicate embedding detection with an epsilon grid order join (Böhm, Braunmüller, Krebs and Kriegel, 2001).

Unit vectors with cosine similarity of at least ``c`` are at most ``epsilon = sqrt(2 - 2c)`` apart, a bound that also
holds in any projection. Vectors are sorted by their cell in an epsilon-wide grid over the leading principal
components. Each interval of the sorted sequence then has a small bounding box, and pairs of intervals whose boxes
are more than epsilon apart can be pruned. The remaining pairs are split recursively: first as DataFrames, down to
blocks of bounded size, then within tasks, down to leaves compared in double precision. The join is exact.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    concat_ws,
    count,
    expr,
    first,
    lit,
    monotonically_increasing_id,
    sort_array,
    spark_partition_id,
    sqrt,
    struct,
    when,
    xxhash64,
)

from langcensus.llm import arrays
from langcensus.llm.frames import derive_columns, map_batches, with_key
from langcensus.llm.links import (
    LINK_SUMMARY_SCHEMA,
    assign_components,
    duplicate_group_aggregates,
    summarise_links,
)
from langcensus.llm.vectors import (
    as_matrix,
    is_valid_embedding,
    compute_embedding_stats,
)
from langcensus.operators.lineage import checkpoint, scratch_tables
from langcensus.session import pickle_module_by_value
from langcensus.sources.tables import create_local_dataframe

pickle_module_by_value(__name__)

# Each level of the distributed recursion costs a few shuffles, so use a high fan-out to keep it shallow.
FAN_OUT = 32
LEAF_ROWS = 256

_ROUNDING_TOLERANCE = 1e-9


def near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.9,
    grid_dimensions: int = 16,
    block_rows: int = 4096,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` (true for a component's smallest id) for each row.

    Two rows are linked if the cosine similarity of their ``embedding`` is at least ``min_cosine``. ``n_links`` counts
    a row's direct neighbours, and ``component_id`` is the smallest ``vec_id`` in its connected component.
    ``grid_dimensions`` and ``block_rows`` affect only performance. Vectors with similar variance in all dimensions
    allow little pruning and take quadratic time.

    A vector has no links if it is null, zero, has a null or non-finite element, or is not of the most common length.
    Duplicate rows are linked to each other. A row with a null id is linked as usual, but is kept only if its
    component has no non-null id. Other columns are ignored. Empty input produces empty output.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("min_cosine must lie between -1 and 1")
    stats = compute_embedding_stats(vectors)
    epsilon = math.sqrt(2 - 2 * min_cosine + _ROUNDING_TOLERANCE)
    fingerprint = concat_ws(":", xxhash64("embedding"), xxhash64(lit(1), "embedding"))
    members = with_key(vectors.select("vec_id", "embedding"), "vec_id", ["embedding"])
    members = members.withColumn(
        "fingerprint", when(is_valid_embedding(stats.dimensions), fingerprint)
    )
    with scratch_tables(vectors.sparkSession, "grid-join") as materialise:
        groups = members.where("fingerprint IS NOT NULL").groupBy("fingerprint")
        groups = materialise(
            groups.agg(
                *duplicate_group_aggregates("vec_id"),
                first("embedding").alias("embedding"),
            )
        )
        axes = _principal_axes(groups, stats.dimensions)[:, :grid_dimensions]
        blocks, block_count = _sorted_blocks(
            groups, axes, epsilon, block_rows, materialise
        )
        pairs = _candidate_block_pairs(
            blocks.select("block", "low", "high"), block_count, axes.shape[1], epsilon
        )
        for side in ("left", "right"):
            side_blocks = blocks.select(
                col("block").alias(side), col("rows").alias(f"{side}_rows")
            )
            pairs = pairs.join(side_blocks.hint("merge"), side)
        join_batch = partial(
            _join_blocks, axes=axes, min_cosine=min_cosine, epsilon=epsilon
        )
        summaries = materialise(map_batches(pairs, join_batch, LINK_SUMMARY_SCHEMA))
        components = assign_components(
            members.select("vec_id", "fingerprint"), groups, summaries, "vec_id"
        )
        is_representative = col("vec_id").eqNullSafe(col("component_id"))
        return checkpoint(
            components.select(
                "vec_id", "n_links", "component_id", is_representative.alias("kept")
            )
        )


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _principal_axes(groups: DataFrame, dimensions: int) -> np.ndarray:
    """Return the eigenvectors of the unit vectors' covariance matrix as columns, in descending order of variance."""

    def compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((dimensions + 1, dimensions + 1))
        for batch in filter(len, batches):
            points = np.column_stack(
                [np.ones(len(batch)), _l2_normalise(as_matrix(batch["embedding"]))]
            )
            sums += points.T @ points
        yield pa.record_batch({"cell": np.arange(sums.size), "moment": sums.ravel()})

    partial_moments = groups.select("embedding").mapInArrow(
        compute_moments, "cell long, moment double"
    )
    cells, totals = partial_moments.groupBy("cell").sum("moment").toArrow().columns
    sums = np.zeros((dimensions + 1, dimensions + 1))
    sums.flat[cells.to_numpy()] = totals.to_numpy()
    scatter = sums[1:, 1:] - np.outer(sums[0, 1:], sums[0, 1:]) / max(sums[0, 0], 1)
    return np.linalg.eigh(scatter)[1][:, ::-1].copy()


def _sorted_blocks(
    groups: DataFrame,
    axes: np.ndarray,
    epsilon: float,
    block_rows: int,
    materialise: Callable[[DataFrame], DataFrame],
) -> tuple[DataFrame, int]:
    """Return the grid-ordered vectors as numbered blocks with ``low``/``high`` bounding boxes, and the block count."""

    def project(batch: pa.RecordBatch) -> list[pa.Array]:
        points = _l2_normalise(as_matrix(batch["embedding"])) @ axes
        lengths = np.full(len(batch), axes.shape[1])
        return [
            arrays.as_lists(values.ravel(), lengths)
            for values in (points, (points // epsilon).astype(np.int32))
        ]

    df = derive_columns(
        groups.select("node", "copies", "embedding"),
        project,
        "point array<double>, cell array<int>",
    )
    df = df.repartitionByRange("cell", "node").sortWithinPartitions("cell", "node")
    df = materialise(
        df.withColumns(
            {"part": spark_partition_id(), "serial": monotonically_increasing_id()}
        )
    )

    partition_stats = sorted(
        df.groupBy("part").agg(F.min("serial"), count("*")).collect()
    )
    starts = list(accumulate((size for _, _, size in partition_stats), initial=0))
    offsets = [
        (partition, start - min_serial)
        for (partition, min_serial, _), start in zip(partition_stats, starts)
    ]
    with_offsets = df.join(
        broadcast(
            create_local_dataframe(df.sparkSession, offsets, "part int, shift long")
        ),
        "part",
    )
    coordinates = [col("point")[axis] for axis in range(axes.shape[1])]
    blocks = with_offsets.groupBy(
        expr(f"(serial + shift) DIV {block_rows} AS block")
    ).agg(
        array(*map(F.min, coordinates)).alias("low"),
        array(*map(F.max, coordinates)).alias("high"),
        sort_array(collect_list(struct("serial", "node", "copies", "embedding"))).alias(
            "rows"
        ),
    )
    return materialise(blocks), math.ceil(starts[-1] / block_rows)


def _candidate_block_pairs(
    boxes: DataFrame, block_count: int, dimensions: int, epsilon: float
) -> DataFrame:
    """Return block pairs ``left <= right`` with bounding boxes within epsilon, pruning recursively by parent box."""
    if block_count <= 1:
        return boxes.selectExpr("block AS left", "block AS right")
    parents = boxes.groupBy(expr(f"block DIV {FAN_OUT} AS block")).agg(
        array(*(F.min(col("low")[axis]) for axis in range(dimensions))).alias("low"),
        array(*(F.max(col("high")[axis]) for axis in range(dimensions))).alias("high"),
    )
    pairs = _candidate_block_pairs(
        parents, math.ceil(block_count / FAN_OUT), dimensions, epsilon
    ).toDF("left_parent", "right_parent")
    for side in ("left", "right"):
        children = boxes.selectExpr(f"block DIV {FAN_OUT}", "block", "low", "high")
        pairs = pairs.join(
            children.toDF(f"{side}_parent", side, f"{side}_low", f"{side}_high"),
            f"{side}_parent",
        )
    gap_template = "left_low[{0}] - right_high[{0}], right_low[{0}] - left_high[{0}]"
    gaps = map(gap_template.format, range(dimensions))
    distance = sqrt(expr(" + ".join(f"pow(greatest(0, {gap}), 2)" for gap in gaps)))
    return pairs.where((col("left") <= col("right")) & (distance <= epsilon)).select(
        "left", "right"
    )


def _join_blocks(
    batch: pa.RecordBatch, axes: np.ndarray, min_cosine: float, epsilon: float
) -> Iterator[pa.RecordBatch]:
    for pair in batch.to_struct_array():
        left = pair["left_rows"].values
        right = pair["right_rows"].values
        rows = (
            left if pair["left"] == pair["right"] else pa.concat_arrays([left, right])
        )
        sorted_vectors = _SortedVectors(rows, axes, min_cosine, epsilon)
        yield from sorted_vectors.join(
            slice(0, len(left)), slice(len(rows) - len(right), len(rows))
        )


class _SortedVectors:
    """The vectors of one or two blocks, in grid order."""

    def __init__(
        self, rows: pa.StructArray, axes: np.ndarray, min_cosine: float, epsilon: float
    ):
        self.nodes = rows.field("node").to_numpy()
        self.copies = rows.field("copies").to_numpy()
        self.vectors = as_matrix(rows.field("embedding"))
        self.units = _l2_normalise(self.vectors)
        self.points = (self.units @ axes).T.copy()
        self.min_cosine = min_cosine
        self.epsilon = epsilon

    def join(self, left: slice, right: slice) -> Iterator[pa.RecordBatch]:
        """Yield summaries of the links between two intervals, which must be identical or disjoint."""
        left_points = self.points[:, left]
        right_points = self.points[:, right]
        gaps = np.maximum(
            left_points.min(axis=1) - right_points.max(axis=1),
            right_points.min(axis=1) - left_points.max(axis=1),
        )
        if np.linalg.norm(np.maximum(gaps, 0)) > self.epsilon:
            return
        shorter, longer = sorted(
            [left, right], key=lambda interval: interval.stop - interval.start
        )
        if longer.stop - longer.start <= LEAF_ROWS:
            yield from self._compare(left, right)
            return
        middle = (longer.start + longer.stop) // 2
        first_half = slice(longer.start, middle)
        second_half = slice(middle, longer.stop)
        if left == right:
            pairs = [
                (first_half, first_half),
                (first_half, second_half),
                (second_half, second_half),
            ]
        else:
            pairs = [(first_half, shorter), (second_half, shorter)]
        for pair in pairs:
            yield from self.join(*pair)

    def _compare(self, left: slice, right: slice) -> Iterator[pa.RecordBatch]:
        cosines = self.units[left] @ self.units[right].T
        if cosines.max() < self.min_cosine - _ROUNDING_TOLERANCE:
            return
        # Recompute cosines near the threshold from the raw vectors, so normalisation error cannot change the result.
        left_indices, right_indices = np.nonzero(
            np.abs(cosines - self.min_cosine) <= _ROUNDING_TOLERANCE
        )
        left_vectors = self.vectors[left][left_indices]
        right_vectors = self.vectors[right][right_indices]
        norms = np.sqrt(
            np.sum(left_vectors**2, axis=1) * np.sum(right_vectors**2, axis=1)
        )
        cosines[left_indices, right_indices] = (
            np.sum(left_vectors * right_vectors, axis=1) / norms
        )
        is_linked = cosines >= self.min_cosine
        left_indices, right_indices = np.nonzero(
            np.triu(is_linked, 1) if left == right else is_linked
        )
        rows = np.r_[left, right]
        yield summarise_links(
            left_indices,
            len(is_linked) + right_indices,
            self.nodes[rows],
            self.copies[rows],
        )
