"""Look up language attributes in a knowledge graph dump instead of the remote service."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count_distinct,
    isnotnull,
    lit,
    sort_array,
    when,
)

from langcensus.functions.text import null_if_empty, resolved_label
from langcensus.operators.concurrency import run_concurrently
from langcensus.operators.graph import inner_edges, reverse_edges, walk
from langcensus.operators.joins import fan_out_join, find_hot_keys, lookup_join
from langcensus.operators.lineage import Measured, checkpoint, checkpoint_and_measure
from langcensus.plans.catalogue import read_catalogue_source
from langcensus.plans.codes import broadcast_known_codes
from langcensus.plans.enrichment import format_attributes, load_attributes
from langcensus.session import get_max_task_rows
from langcensus.sources.tables import read_table, read_tables
from langcensus.sources.warehouse import Warehouse

# Graph IDs of the properties used here and of the root language class.
HAS_CODE = "P220"
INSTANCE_OF = "P31"
SUBCLASS_OF = "P279"
HAS_STAGE = "P3823"
HAS_SCRIPT = "P282"
LANGUAGE_CLASS = "Q34770"

LABEL_LANGUAGE = "en"

# Optional language attributes, as a mapping of binding variable name to property ID.
ATTRIBUTES = {"egids": HAS_STAGE, "writing_system": HAS_SCRIPT, "family": SUBCLASS_OF}


def statements(
    triples: DataFrame, property_id: str, subject_col: str, object_col: str
) -> DataFrame:
    """Select the subject and object of each triple with the given property, keeping duplicates."""
    return triples.where(col("p") == property_id).select(
        col("s").alias(subject_col), col("o").alias(object_col)
    )


def subclass_edges(triples: DataFrame) -> DataFrame:
    """Return edges from each class or language (``src``) to its parent (``dst``)."""
    return statements(triples, SUBCLASS_OF, "src", "dst")


def coded_entities(triples: DataFrame, codes: DataFrame) -> DataFrame:
    """Return the distinct (``entity``, ``iso639_3``) pairs for known codes."""
    return (
        statements(triples, HAS_CODE, "entity", "iso639_3")
        .join(codes, "iso639_3", "semi")
        .distinct()
    )


def english_labels(labels: DataFrame, entity_ids: DataFrame) -> Measured:
    """Return the single English ``label`` of each given ``entity`` that has one. Other labels are not shuffled."""
    en_labels = labels.where(col("lang") == LABEL_LANGUAGE).select("entity", "label")
    return checkpoint_and_measure(
        lookup_join(
            en_labels, entity_ids.toDF("entity").distinct(), "entity", "semi"
        ).distinct()
    )


def with_label(
    df: DataFrame, labels: Measured, id_col: str, label_col: str = "label"
) -> DataFrame:
    """Add the English label for ``id_col``, falling back to the ID itself. Assumes few rows per ID (no skew)."""
    return df.join(
        labels.renamed(id_col, label_col).for_join(), id_col, "left"
    ).withColumn(label_col, coalesce(label_col, id_col))


def language_classes(triples: DataFrame) -> DataFrame:
    """Return each language ``class_id`` with its shortest distance (``steps``) to the root language class."""
    root = triples.sparkSession.range(1, numPartitions=1).select(
        lit(LANGUAGE_CLASS).alias("origin")
    )
    edges = subclass_edges(triples)
    parent_classes = checkpoint_and_measure(
        walk(root, reverse_edges(inner_edges(edges))).select(
            col("node").alias("dst"), "steps"
        )
    )
    subclasses = lookup_join(edges, parent_classes, "dst").select(
        "src", col("steps") + 1
    )
    classes = parent_classes.rows.union(subclasses).toDF("class_id", "steps")
    return classes.groupBy("class_id").agg(F.min("steps").alias("steps"))


def language_entities(triples: DataFrame) -> DataFrame:
    """Return every ``entity`` that is an instance of a language class."""
    instances = statements(triples, INSTANCE_OF, "entity", "class_id")
    classes = language_classes(triples).select("class_id")
    return (
        lookup_join(instances, classes, "class_id", "semi").select("entity").distinct()
    )


def count_class_instances(triples: DataFrame) -> DataFrame:
    """Return :func:`language_classes` with a count of distinct direct ``instances`` per class."""
    instances = statements(triples, INSTANCE_OF, "entity", "class_id")
    counts = instances.groupBy("class_id").agg(
        count_distinct("entity").alias("instances")
    )
    return (
        language_classes(triples)
        .join(counts, "class_id", "left")
        .fillna(0, ["instances"])
    )


def match_entities(
    triples: DataFrame, labels: DataFrame, codes: DataFrame
) -> DataFrame:
    """Return the entities matching each known code, with their label and an ``is_language`` flag."""
    entities = coded_entities(triples, codes)
    languages, en_labels = run_concurrently(
        triples.sparkSession,
        lambda: language_entities(triples),
        lambda: english_labels(labels, entities.select("entity")),
    )
    matches = with_label(entities, en_labels, "entity")
    return matches.join(
        languages.withColumn("is_language", lit(True)), "entity", "left"
    ).select(
        "iso639_3", "entity", "label", isnotnull("is_language").alias("is_language")
    )


def _get_entities_and_attributes(
    triples: DataFrame, labels: DataFrame, codes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the language entities for each code and their attribute values, both with labels."""
    matches = checkpoint(
        coded_entities(triples, codes).join(
            language_entities(triples), "entity", "semi"
        )
    )
    attribute_triples = triples.where(col("p").isin(*ATTRIBUTES.values())).selectExpr(
        "s AS entity", "p", "o AS value"
    )
    values = checkpoint(
        lookup_join(
            attribute_triples, matches.select("entity").distinct(), "entity", "semi"
        ).distinct()
    )
    en_labels = english_labels(
        labels, matches.select("entity").union(values.select("value"))
    )
    values = lookup_join(values, en_labels.renamed("value", "label"), "value", "left")
    return with_label(matches, en_labels, "entity", "wd_label"), values.withColumn(
        "label", coalesce("label", "value")
    )


def build_attribute_bindings(
    triples: DataFrame, labels: DataFrame, codes: DataFrame
) -> DataFrame:
    """Return every combination of EGIDS stage, script and direct family per code and language entity."""
    bindings, values = _get_entities_and_attributes(triples, labels, codes)
    values = checkpoint_and_measure(values)
    may_have_hot_keys = values.row_count > get_max_task_rows(triples.sparkSession)
    attributes = []
    for variable, property_id in ATTRIBUTES.items():
        attribute_values = values.rows.where(col("p") == property_id).select(
            "entity",
            col("value").alias(variable),
            col("label").alias(f"{variable}_label"),
        )
        attributes.append(
            (
                attribute_values,
                find_hot_keys(attribute_values, "entity") if may_have_hot_keys else [],
            )
        )
    # Join skewed attributes last, so no later join shuffles a hot key's rows back into one partition.
    for attribute_values, hot_keys in sorted(
        attributes, key=lambda attribute: len(attribute[1])
    ):
        bindings = fan_out_join(bindings, attribute_values, "entity", hot_keys)
    return bindings.select(
        col("iso639_3").alias("iso"),
        col("entity").alias("wd"),
        *ATTRIBUTES,
        "wd_label",
        *(f"{variable}_label" for variable in ATTRIBUTES),
    )


def aggregate_graph_attributes(
    triples: DataFrame, labels: DataFrame, codes: DataFrame
) -> DataFrame:
    """Return one attribute row per matched code, taking the maximum valid value because the dump is unordered.

    Values are pre-aggregated per entity to avoid building their Cartesian product.
    """
    matches, values = _get_entities_and_attributes(triples, labels, codes)
    stage, script, family = (
        when(col("p") == property_id, resolved_label("label"))
        for property_id in ATTRIBUTES.values()
    )
    entity_attributes = values.groupBy("entity", script.alias("script")).agg(
        F.max(stage).alias("egids_status"), F.max(family).alias("language_family")
    )
    code_attributes = (
        lookup_join(
            entity_attributes,
            matches.select("entity", "iso639_3"),
            "entity",
            source=values,
        )
        .unionByName(matches, allowMissingColumns=True)
        .groupBy("iso639_3")
        .agg(
            F.max(null_if_empty("entity")).alias("wd_qid"),
            F.max(null_if_empty("wd_label")).alias("wd_label"),
            F.max("egids_status").alias("egids_status"),
            F.max("language_family").alias("language_family"),
            sort_array(collect_set("script")).alias("scripts"),
        )
    )
    return format_attributes(code_attributes)


def graph_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Read the graph triples, entity labels and known codes."""
    triples, labels, catalogue = read_tables(
        spark, data_dir, "graph_triples", "entity_labels", "languages"
    )
    return triples, labels, broadcast_known_codes(catalogue)


def language_class_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the root language class and all of its transitive subclasses."""
    return count_class_instances(read_table(spark, data_dir, "graph_triples"))


def match_language_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match catalogue codes to graph entities and flag the entities that are languages."""
    return match_entities(*graph_inputs(spark, data_dir))


def graph_bindings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every combination of endangerment stage, script and family per language entity, with labels."""
    return build_attribute_bindings(*graph_inputs(spark, data_dir))


def build_enrichment_from_graph(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    codes_from: str = "languages",
    allow_empty: bool = True,
) -> DataFrame:
    """Build, export and load the attribute table from the graph dump."""
    warehouse = Warehouse(spark, output_dir)
    catalogue = read_catalogue_source(warehouse, data_dir, codes_from)
    attributes = aggregate_graph_attributes(
        *read_tables(spark, data_dir, "graph_triples", "entity_labels"),
        broadcast_known_codes(catalogue),
    )
    return load_attributes(attributes, catalogue, warehouse, allow_empty=allow_empty)
