"""Knowledge-graph structure: ancestors, cycles and clusters of equivalent language codes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    bool_and,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    lit,
)

from langcensus.functions.codes import is_valid_code
from langcensus.operators.components import connected_components
from langcensus.operators.concurrency import run_concurrently
from langcensus.operators.graph import inner_edges, strongly_connected_components, walk
from langcensus.operators.joins import lookup_join
from langcensus.operators.lineage import checkpoint
from langcensus.plans.codes import broadcast_known_codes
from langcensus.plans.knowledge_graph import (
    HAS_CODE,
    coded_entities,
    english_labels,
    statements,
    subclass_edges,
    with_label,
)
from langcensus.plans.speakers import get_valid_totals
from langcensus.sources.tables import read_table, read_tables


def _find_parent_ancestors(members: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Pair each direct parent (``origin``) of the members with itself and each of its ancestors (``node``).

    Siblings share ancestors, so the traversal starts from each distinct parent rather than each member.
    """
    return walk(members.select("origin").distinct(), hierarchy)


def find_ancestors(triples: DataFrame) -> DataFrame:
    """Return each coded entity's ancestors, excluding itself, with the minimum ``steps`` and a root flag."""
    edges = subclass_edges(triples).where("src != dst")
    entities = (
        statements(triples, HAS_CODE, "entity", "code").select("entity").distinct()
    )
    members, hierarchy = run_concurrently(
        triples.sparkSession,
        lambda: checkpoint(
            lookup_join(
                edges.toDF("entity", "origin"), entities, "entity", "semi"
            ).distinct()
        ),
        lambda: checkpoint(inner_edges(edges)),
    )
    non_roots = hierarchy.select(
        col("src").alias("node"), lit(False).alias("is_top")
    ).distinct()
    ancestors = lookup_join(
        _find_parent_ancestors(members, hierarchy), non_roots, "node", "left"
    ).fillna(True, ["is_top"])
    return (
        lookup_join(members, ancestors, "origin")
        .where("entity != node")
        .groupBy("entity", col("node").alias("ancestor"))
        .agg((F.min("steps") + 1).alias("steps"), bool_and("is_top").alias("is_top"))
    )


def aggregate_families(
    triples: DataFrame, labels: DataFrame, records: DataFrame, codes: DataFrame
) -> DataFrame:
    """Count distinct known codes and sum their speakers for each family at every level of the hierarchy.

    The totals have at most one row per valid code, so they are small enough to broadcast.
    """
    edges = subclass_edges(triples)
    parents = lookup_join(
        edges.toDF("entity", "origin"), coded_entities(triples, codes), "entity"
    )
    members, totals = run_concurrently(
        triples.sparkSession,
        lambda: checkpoint(parents.select("iso639_3", "origin").distinct()),
        lambda: get_valid_totals(records, codes),
    )
    families = checkpoint(
        lookup_join(
            members, _find_parent_ancestors(members, inner_edges(edges)), "origin"
        )
        .select("iso639_3", col("node").alias("family"))
        .distinct()
        .join(broadcast(totals), "iso639_3", "left")
        .groupBy("family")
        .agg(
            count("*").alias("codes"),
            coalesce(F.sum("speaker_count"), lit(0)).alias("speakers"),
        )
    )
    family_labels = english_labels(labels, families.select("family"))
    return with_label(families, family_labels, "family").select(
        "family", "label", "codes", "speakers"
    )


def find_cycles(triples: DataFrame) -> DataFrame:
    """Return entities in cycles, with the minimum id and size of their strongly connected component."""
    members = checkpoint(
        strongly_connected_components(subclass_edges(triples)).toDF(
            "entity", "group_id"
        )
    )
    component_sizes = members.groupBy("group_id").agg(count("*").alias("group_size"))
    return lookup_join(members, component_sizes, "group_id").select(
        "entity", "group_id", "group_size"
    )


def cluster_codes(triples: DataFrame) -> DataFrame:
    """Group valid codes into connected components, linking codes that share an entity.

    Linking each of an entity's codes to its minimum code yields the same components as linking all
    pairs. The size of every later step is bounded by the 17,576 possible codes.
    """
    edges = checkpoint(
        statements(triples, HAS_CODE, "entity", "code")
        .where(is_valid_code("code"))
        .groupBy("entity")
        .agg(collect_set("code").alias("codes"))
        .select(explode("codes").alias("src"), array_min("codes").alias("dst"))
        .groupBy("src", "dst")
        .agg(count_if(col("src") == col("dst")).alias("entities"))
    )
    components = connected_components(edges).toDF("iso639_3", "component")
    cluster_window = Window.partitionBy("cluster_code")
    return (
        edges.groupBy(col("src").alias("iso639_3"))
        .agg(F.sum("entities").alias("entities"))
        .join(broadcast(components), "iso639_3", "left")
        .withColumn("cluster_code", coalesce("component", "iso639_3"))
        .select(
            "iso639_3",
            "cluster_code",
            count("*").over(cluster_window).alias("cluster_codes"),
            F.sum("entities").over(cluster_window).alias("cluster_entities"),
        )
    )


def family_ancestors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the direct and transitive ancestor families of each coded entity."""
    return find_ancestors(read_table(spark, data_dir, "graph_triples"))


def speakers_by_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up language and speaker counts for every family in the graph, including all subfamilies."""
    triples, labels, records, catalogue = read_tables(
        spark, data_dir, "graph_triples", "entity_labels", "people_groups", "languages"
    )
    return aggregate_families(
        triples, labels, records, broadcast_known_codes(catalogue)
    )


def subclass_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find classes and families in subclass cycles, grouped by strongly connected component."""
    return find_cycles(read_table(spark, data_dir, "graph_triples"))


def code_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster codes that the graph treats as one language because they share entities."""
    return cluster_codes(read_table(spark, data_dir, "graph_triples"))
