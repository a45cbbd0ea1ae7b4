"""Scalable, join-based reachability and strongly connected components over an edge table ``(src, dst)``."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    struct,
    xxhash64,
)

from langcensus.functions.columns import record
from langcensus.operators.joins import lookup_join
from langcensus.operators.lineage import (
    checkpoint,
    checkpoint_and_measure,
    new_scratch_dir,
    scratch_tables,
)

HOPS_PER_ROUND = 4

# Keep trimming while each pass retains less than this fraction of the edges, then switch to label propagation.
_TRIM_RATIO_THRESHOLD = 0.8

Materializer = Callable[[DataFrame], DataFrame]


def inner_edges(edges: DataFrame) -> DataFrame:
    """Return the edges whose source node has an incoming edge.

    Most nodes in a hierarchy are leaves. Traversing only the inner edges and joining the leaves
    back afterwards keeps most of the graph out of the iteration.
    """
    return lookup_join(
        edges, edges.select(col("dst").alias("src")).distinct(), "src", "semi"
    )


def reverse_edges(edges: DataFrame) -> DataFrame:
    return edges.select(col("dst").alias("src"), col("src").alias("dst"))


def walk(origins: DataFrame, edges: DataFrame) -> DataFrame:
    """Return every ``node`` reachable from each ``origin``, including itself, with the minimum ``steps``.

    Runs a breadth-first search with no depth limit. Each round expands the frontier by a few hops and
    appends the unvisited pairs to a table. Paths are deduplicated after every hop, so cycles and diamonds
    do not multiply rows. Only plain joins are used, so adaptive query execution handles skewed nodes.
    """
    spark = origins.sparkSession
    key_cols = ["origin", "node"]
    edge_and_self_loop = array(
        record(node="src", dst="dst", cost=lit(1)),
        record(node="dst", dst="dst", cost=lit(0)),
    )
    hops = checkpoint_and_measure(
        edges.select(inline(edge_and_self_loop)).distinct()
    ).for_join()

    def keep_shortest(paths: DataFrame) -> DataFrame:
        return paths.groupBy(key_cols).agg(F.min("steps").alias("steps"))

    def extend_paths(paths: DataFrame) -> DataFrame:
        return paths.join(hops, "node").selectExpr(
            "origin", "dst AS node", "steps + cost AS steps"
        )

    def expand_frontier(frontier: DataFrame) -> DataFrame:
        for _ in range(HOPS_PER_ROUND - 1):
            frontier = keep_shortest(extend_paths(frontier))
        return extend_paths(frontier)

    seeds = origins.select("origin", col("origin").alias("node"), lit(0).alias("steps"))
    new_paths = keep_shortest(seeds.union(expand_frontier(seeds)))
    depth = HOPS_PER_ROUND
    scratch_dir = new_scratch_dir(spark, "walk")
    while True:
        observation = Observation()
        new_paths.observe(observation, F.max("steps").alias("deepest")).write.parquet(
            scratch_dir, mode="append"
        )
        visited = spark.read.schema(seeds.schema).parquet(scratch_dir)
        if observation.get["deepest"] != depth:
            return visited
        new_paths = keep_shortest(
            expand_frontier(visited.where(col("steps") == depth))
        ).join(visited, key_cols, "anti")
        depth += HOPS_PER_ROUND


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` on a cycle with its ``component``, identified by the component's smallest node.

    After trimming sources and sinks, each remaining node is labelled with its minimum descendant and
    minimum ancestor. If the two labels are equal, they identify its component. A cycle cannot span
    different label pairs, so the search repeats within each unresolved group.
    """
    with scratch_tables(edges.sparkSession, "cycles") as materialize:
        named_edges, edge_count = _trim_sources_and_sinks(
            inner_edges(edges).select("src", "dst").distinct(), materialize
        )
        # Hashing a long is collision-free, and hash order splits the graph as well as a random order would.
        node_id = xxhash64(monotonically_increasing_id())
        nodes = named_edges.groupBy(col("src").alias("name")).agg(
            expr("bool_or(src = dst) AS loops")
        )
        nodes = materialize(nodes.withColumn("node", node_id))
        edges = materialize(
            _join_endpoint_values(named_edges, nodes.drop("loops")).selectExpr(
                "at_src AS src", "at_dst AS dst"
            )
        )
        assignments = [nodes.selectExpr("node", "node AS root").limit(0)]
        while edge_count:
            labels = materialize(_propagate_min_labels(edges, materialize))
            assignments.append(labels.where("ahead = behind").select("node", "ahead"))
            unresolved = labels.where("ahead != behind").select(
                "node", struct("ahead", "behind")
            )
            same_label_edges = _join_endpoint_values(edges, unresolved).where(
                "at_src = at_dst"
            )
            edges, edge_count = _trim_sources_and_sinks(
                same_label_edges.select("src", "dst"), materialize
            )
        members = materialize(reduce(DataFrame.union, assignments).join(nodes, "node"))
        is_cycle = expr("count(*) > 1 OR bool_or(loops) AS is_cycle")
        components = (
            members.groupBy("root")
            .agg(F.min("name").alias("component"), is_cycle)
            .where("is_cycle")
        )
        return checkpoint(
            lookup_join(members, components, "root").selectExpr(
                "name AS node", "component"
            )
        )


def _materialize_and_count(
    df: DataFrame, condition: Column, materialize: Materializer
) -> tuple[DataFrame, int]:
    observation = Observation()
    return (
        materialize(df.observe(observation, count_if(condition).alias("rows"))),
        observation.get["rows"],
    )


def _join_endpoint_values(edges: DataFrame, node_values: DataFrame) -> DataFrame:
    """Inner-join (node, value) rows to both edge endpoints, adding the values as ``at_src`` and ``at_dst``."""
    return edges.join(node_values.toDF("src", "at_src"), "src").join(
        node_values.toDF("dst", "at_dst"), "dst"
    )


def _trim_sources_and_sinks(
    edges: DataFrame, materialize: Materializer
) -> tuple[DataFrame, int]:
    """Drop edges incident to source or sink nodes, and return the remaining edges and their count."""
    (edges, count), previous_count = _materialize_and_count(
        edges, lit(True), materialize
    ), float("inf")
    while 0 < count < _TRIM_RATIO_THRESHOLD * previous_count:
        endpoints = edges.select(posexplode(array("src", "dst")).alias("end", "node"))
        inner_nodes = (
            endpoints.groupBy("node")
            .agg((F.min("end") < F.max("end")).alias("passable"))
            .where("passable")
        )
        previous_count = count
        edges, count = _materialize_and_count(
            _join_endpoint_values(edges, inner_nodes).select("src", "dst"),
            lit(True),
            materialize,
        )
    return edges, count


def _propagate_min_labels(edges: DataFrame, materialize: Materializer) -> DataFrame:
    """Label each ``node`` with its minimum descendant (``ahead``) and ancestor (``behind``), including itself.

    Labels propagate forwards and backwards at the same time, and only those changed in the last pass are
    sent along edges. Each node also adopts its label's label (pointer jumping) and sends that node its own
    label for the opposite direction. With these shortcuts, a chain or ring converges in O(log n) passes.
    """
    both_directions = array(
        record(forward=lit(True), src="src", dst="dst"),
        record(forward=lit(False), src="dst", dst="src"),
    )
    arcs = edges.select(inline(both_directions))

    def get_neighbour_labels(pointers: DataFrame, labels: DataFrame) -> DataFrame:
        joined = pointers.toDF("forward", "src", "node").join(
            labels, ["forward", "node"]
        )
        return joined.selectExpr("forward", "src AS node", "label", "NULL AS old")

    nodes = arcs.selectExpr(
        "explode(array(true, false)) AS forward",
        "src AS node",
        "src AS label",
        "src AS old",
    )
    candidates = nodes.union(arcs.selectExpr("forward", "src", "dst", "NULL"))
    while True:
        min_labels = candidates.groupBy("forward", "node").agg(
            F.min("label").alias("label"), F.min("old").alias("old")
        )
        state, changed_count = _materialize_and_count(
            min_labels, expr("label < old"), materialize
        )
        if not changed_count:
            label_aggs = expr("max(if(forward, label, NULL)) AS ahead"), expr(
                "max(if(forward, NULL, label)) AS behind"
            )
            return state.groupBy("node").agg(*label_aggs)
        shortcuts = state.selectExpr(
            "stack(2, forward, node, label, NOT forward, old, node)"
        ).where("col1 != col2")
        current_labels = state.selectExpr("forward", "node", "label", "label AS old")
        candidates = current_labels.union(
            get_neighbour_labels(arcs, state.where("label < old"))
        ).union(get_neighbour_labels(shortcuts, state))
