"""Connected components of an undirected graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, greatest, inline, least, when

from langcensus.functions.columns import record
from langcensus.operators.lineage import checkpoint, scratch_tables


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the ``(src, dst)`` edges to its ``component``, identified by its smallest node.

    The smallest node of each component gets no row of its own. Nodes may be of any orderable type.

    Large-star and small-star steps alternate until every component is a star around its smallest node
    (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014). The edge count never grows, and
    a chain converges in a logarithmic number of iterations. Skew from high-degree nodes only affects partial
    aggregations and plain joins, which adaptive query execution splits.
    """
    oriented_edges = edges.select(
        greatest("src", "dst").alias("node"), least("src", "dst").alias("other")
    )
    with scratch_tables(edges.sparkSession, "components") as materialise:
        current_edges = materialise(oriented_edges.where("node > other").distinct())
        while not _is_star_forest(current_edges):
            current_edges = materialise(_small_star(_large_star(current_edges)))
        return checkpoint(current_edges.toDF("node", "component"))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.select(
        inline(
            array(
                record(node="node", other="other"), record(node="other", other="node")
            )
        )
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has no other neighbour."""
    neighbours = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("other").alias("least"), F.max("other").alias("most"))
    )
    return neighbours.where("least < node AND least < most").isEmpty()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("other").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = edges.join(_min_neighbours(edges).toDF("other", "least"), "other", "left")
    return joined.select("node", coalesce("least", "other").alias("other"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to its smallest neighbour."""
    source_node = when(col("other") == col("least"), col("node")).otherwise(
        col("other")
    )
    return (
        edges.join(_min_neighbours(edges), "node")
        .select(source_node, "least")
        .toDF("node", "other")
        .distinct()
    )
