"""Aggregate lookup results into one row of knowledge-graph attributes per language.

Each attribute independently takes its last valid value, ordered by batch and position, so an unbound
variable never overwrites an earlier value. Writing systems are collected into a set.
"""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    isnotnull,
    isnull,
    lit,
    max_by,
    sort_array,
    struct,
    when,
)

from langcensus.functions.codes import is_valid_code
from langcensus.functions.columns import ColumnLike, record
from langcensus.functions.text import (
    last_segment,
    null_if_empty,
    empty_if_null,
    resolved_label,
)
from langcensus.operators.constraints import broken_rules
from langcensus.operators.lineage import checkpoint, checkpoint_with_metrics
from langcensus.plans.catalogue import read_catalogue_source
from langcensus.plans.codes import report_coverage, materialize_known_codes
from langcensus.schemas import ENRICHMENT
from langcensus.sources.loading import reload_table
from langcensus.sources.responses import (
    select_successful_responses,
    flatten_bindings,
    explode_bindings,
)
from langcensus.sources.tables import read_table
from langcensus.sources.warehouse import Warehouse

EXPORT_PATH = "exports/enrichment"
QUARANTINE_TABLE = "quarantine/enrichment"
UNANSWERED_BATCHES_TABLE = "audits/unanswered_batches"
MERGED_TABLE = "merged_enrichment"

SINGLE_VALUED_COLUMNS = ("wd_qid", "wd_label", "egids_status", "language_family")
SCRIPT_SEPARATOR = "; "


def clean_bindings(bindings: DataFrame) -> DataFrame:
    """Filter to bindings with a valid code, map them to attribute columns and set invalid values to null."""
    return bindings.where(is_valid_code("iso")).select(
        col("iso").alias("iso639_3"),
        struct("batch_id", "pos").alias("order"),
        null_if_empty(last_segment("wd")).alias("wd_qid"),
        null_if_empty("wd_label").alias("wd_label"),
        resolved_label("egids_label").alias("egids_status"),
        resolved_label("family_label").alias("language_family"),
        resolved_label("writing_system_label").alias("script"),
    )


def last_valid(column: str) -> Column:
    """Return an aggregate for the column's last non-null value in the output of :func:`clean_bindings`."""
    return max_by(column, when(isnotnull(column), col("order"))).alias(column)


def aggregate_bindings(bindings: DataFrame) -> DataFrame:
    """Return the last valid values and distinct ``scripts`` per code. Also supports streaming DataFrames."""
    scripts = sort_array(collect_set("script")).alias("scripts")
    return (
        clean_bindings(bindings)
        .groupBy("iso639_3")
        .agg(*map(last_valid, SINGLE_VALUED_COLUMNS), scripts)
    )


def format_attributes(aggregated: DataFrame, *extra_columns: ColumnLike) -> DataFrame:
    """Format aggregated rows for the enrichment table: replace nulls with ``''`` and concatenate scripts."""
    string_columns = {column: empty_if_null(column) for column in SINGLE_VALUED_COLUMNS}
    string_columns["writing_systems"] = concat_ws(SCRIPT_SEPARATOR, "scripts")
    return aggregated.withColumns(string_columns).select(
        *ENRICHMENT.columns, *extra_columns
    )


def build_attribute_table(bindings: DataFrame) -> DataFrame:
    """Build one formatted attribute row per valid code, including codes missing from the catalogue."""
    return format_attributes(aggregate_bindings(bindings))


def find_conflicts(bindings: DataFrame) -> DataFrame:
    """Return the distinct count, chosen value and row counts per code and ``field`` with conflicting valid values."""
    value_counts = (
        clean_bindings(bindings)
        .drop("script")
        .distinct()
        .unpivot(["iso639_3", "order"], list(SINGLE_VALUED_COLUMNS), "field", "value")
        .where("value IS NOT NULL")
        .groupBy("iso639_3", "field", "value")
        .agg(count("*").alias("rows"), F.max("order").alias("order"))
    )
    field_stats = value_counts.groupBy("iso639_3", "field").agg(
        count("*").alias("value_count"),
        max_by("value", "order").alias("chosen"),
        F.sum("rows").alias("valid_rows"),
        max_by("rows", "order").alias("chosen_rows"),
    )
    return field_stats.where("value_count > 1")


def merge_attributes(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert aggregated updates into the existing rows and record each row's change type in ``change``."""
    columns = [*SINGLE_VALUED_COLUMNS, "scripts"]
    old, new = col("old"), col("new")
    joined = existing.select("iso639_3", struct(columns).alias("old")).join(
        updates.select("iso639_3", struct(columns).alias("new")), "iso639_3", "full"
    )
    scripts = array_union(
        coalesce(old["scripts"], array()), coalesce(new["scripts"], array())
    )
    merged = record(
        **{
            column: coalesce(new[column], old[column])
            for column in SINGLE_VALUED_COLUMNS
        },
        scripts=sort_array(scripts)
    )
    change_type = (
        when(old.isNull(), "inserted")
        .when(col("merged") == old, "unchanged")
        .otherwise("updated")
    )
    return joined.withColumn("merged", merged).select(
        "iso639_3", "merged.*", change_type.alias("change")
    )


def upsert_bindings(bindings: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert into ``merged_enrichment`` and return it. The bindings must be newer than any already merged."""
    aggregated = aggregate_bindings(bindings)
    if warehouse.exists(MERGED_TABLE):
        merged = merge_attributes(warehouse.read(MERGED_TABLE), aggregated)
    else:
        merged = aggregated.withColumn("change", lit("inserted"))
    warehouse.publish({MERGED_TABLE: merged})
    return format_attributes(warehouse.read(MERGED_TABLE), "change")


def load_attributes(
    attributes: DataFrame,
    catalogue: DataFrame,
    warehouse: Warehouse,
    audit_tables: Mapping[str, DataFrame] | None = None,
    notes: Mapping[str, Any] | None = None,
    allow_empty: bool = True,
) -> DataFrame:
    """Export all attribute rows, quarantine invalid rows and overwrite the enrichment table with the rest.

    Coverage of the known codes is logged and recorded in the notes as ``enrichment.coverage``.
    """
    codes, code_count = materialize_known_codes(catalogue)
    unknown_code_reason = when(isnull("known"), "iso639_3 is not in the catalogue")
    flagged = attributes.join(codes.withColumn("known", lit(True)), "iso639_3", "left")
    validated, metrics = checkpoint_with_metrics(
        flagged.withColumn("reason", broken_rules(ENRICHMENT, unknown_code_reason)),
        matched=count("known"),
    )
    side_outputs = {
        EXPORT_PATH: validated.select(*ENRICHMENT.columns),
        QUARANTINE_TABLE: validated.where("reason IS NOT NULL").drop("known"),
        **(audit_tables or {}),
    }
    notes = {
        "enrichment.coverage": report_coverage(
            "attributes", metrics["matched"], code_count
        ),
        **(notes or {}),
    }
    valid_rows = validated.where("reason IS NULL")
    reload_table(
        warehouse, ENRICHMENT, valid_rows, codes, allow_empty, side_outputs, notes
    )
    return warehouse.read(ENRICHMENT.name)


def load_enrichment(
    responses: DataFrame,
    catalogue: DataFrame,
    warehouse: Warehouse,
    notes: Mapping[str, Any] | None = None,
    allow_empty: bool = True,
) -> DataFrame:
    """Load the enrichment table from stored responses and audit batches with no successful response."""
    results = checkpoint(select_successful_responses(responses))
    audit_tables = {
        UNANSWERED_BATCHES_TABLE: results.where("bindings IS NULL").select("batch_id")
    }
    return load_attributes(
        build_attribute_table(explode_bindings(results)),
        catalogue,
        warehouse,
        audit_tables,
        notes,
        allow_empty,
    )


def fold_bindings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate flat lookup results into one attribute row per language code."""
    return build_attribute_table(read_table(spark, data_dir, "lookup_bindings"))


def binding_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report language attributes whose conflicting lookup values were resolved by taking the latest."""
    return find_conflicts(read_table(spark, data_dir, "lookup_bindings"))


def build_enrichment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    codes_from: str = "languages",
    allow_empty: bool = True,
) -> DataFrame:
    """Build validated attribute rows from stored graph-service responses, then export and load them."""
    warehouse = Warehouse(spark, output_dir)
    responses = read_table(spark, data_dir, "lookup_responses")
    catalogue = read_catalogue_source(warehouse, data_dir, codes_from)
    return load_enrichment(responses, catalogue, warehouse, allow_empty=allow_empty)


def merge_enrichment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new lookup results into the stored attributes, so that missing batches do not erase data.

    The first run initialises the table from the older, flat lookup results.
    """
    warehouse = Warehouse(spark, output_dir)
    if not warehouse.exists(MERGED_TABLE):
        upsert_bindings(read_table(spark, data_dir, "lookup_bindings"), warehouse)
    return upsert_bindings(flatten_bindings(spark, data_dir), warehouse)
