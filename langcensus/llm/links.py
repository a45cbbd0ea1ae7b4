"""Reduce the links from a similarity join to one row per item, without materialising all pairs.

The join compares only one *representative* from each group of exact duplicates. Each task aggregates its links
into one row per linked representative, so the output is linear in the size of a near-duplicate group.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct

from langcensus.llm.frames import KEY
from langcensus.operators.components import connected_components
from langcensus.operators.joins import lookup_join
from langcensus.operators.lineage import checkpoint
from langcensus.session import pickle_module_by_value

pickle_module_by_value(__name__)

LINK_SUMMARY_SCHEMA = "node long, root long, n_links long"


def duplicate_group_aggregates(id_column: str) -> list[Column]:
    """Return aggregates for an exact-duplicate group: ``least_id``, that row's key as ``node``, and ``copies``."""
    representative = F.min(struct(col(id_column).isNull(), id_column, KEY))
    return [
        representative[KEY].alias("node"),
        representative[id_column].alias("least_id"),
        count("*").alias("copies"),
    ]


def summarise_links(
    left: np.ndarray, right: np.ndarray, nodes: np.ndarray, group_sizes: np.ndarray
) -> pa.RecordBatch:
    """Return each linked ``node`` with the smallest node in its local component and the number of rows it links to.

    Each link must appear once, as a pair of ``left`` and ``right`` indices into ``nodes`` and ``group_sizes``.
    """
    n_links = np.bincount(left, group_sizes[right], len(nodes)) + np.bincount(
        right, group_sizes[left], len(nodes)
    )
    sorted_nodes, rank = np.unique(nodes, return_inverse=True)
    root = np.arange(len(sorted_nodes))
    left = rank[left]
    right = rank[right]
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, root[root]):
            root = root[root]
        roots_differ = root[left] != root[right]
        left = root[left[roots_differ]]
        right = root[right[roots_differ]]
    summary = pa.record_batch(
        {
            "node": nodes,
            "root": sorted_nodes[root[rank]],
            "n_links": n_links.astype(np.int64),
        }
    )
    return summary.filter(n_links > 0)


def assign_components(
    members: DataFrame, groups: DataFrame, summaries: DataFrame, id_column: str
) -> DataFrame:
    """Add ``n_links`` and ``component_id``, the smallest id in each member's connected component, including its own.

    ``members`` has a ``fingerprint`` column, which is null for rows that cannot be linked. ``groups`` has one row
    per fingerprint, with the columns from ``duplicate_group_aggregates``.
    Linked members also get their component's ``leader``: the representative with the smallest id.
    """
    components = connected_components(
        summaries.selectExpr("node AS src", "root AS dst")
    )
    external_link_counts = summaries.groupBy("node").agg(
        F.sum("n_links").alias("outward")
    )
    linked_groups = groups.join(external_link_counts, "node", "left").join(
        components, "node", "left"
    )
    linked_groups = linked_groups.selectExpr(
        "fingerprint",
        "node",
        "least_id",
        "coalesce(component, node) AS component",
        "coalesce(outward, 0) + copies - 1 AS n_links",
    )
    linked_groups = checkpoint(linked_groups.where("n_links > 0"))
    leader = F.min(struct(col("least_id").isNull(), "least_id", "node"))
    leaders = linked_groups.groupBy("component").agg(
        leader["least_id"].alias("component_id"), leader["node"].alias("leader")
    )
    component_lookup = linked_groups.join(leaders, "component").drop(
        "component", "node", "least_id"
    )
    return lookup_join(members, component_lookup, "fingerprint", "left").withColumns(
        {
            "n_links": coalesce("n_links", lit(0)),
            "component_id": coalesce("component_id", id_column),
        }
    )
