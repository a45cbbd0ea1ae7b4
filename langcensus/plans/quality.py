"""Data quality reports on invalid, duplicate, missing and inconsistent source data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    flatten,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    try_subtract,
    when,
)

from langcensus.functions.codes import normalise_entry_code, is_valid_code
from langcensus.functions.numbers import is_decimal, is_negative
from langcensus.functions.text import normalise_name, null_if_empty
from langcensus.operators.fuzzy import one_edit_join
from langcensus.operators.joins import lookup_join
from langcensus.operators.lineage import checkpoint
from langcensus.operators.unions import labelled_union
from langcensus.plans.codes import (
    broadcast_known_codes,
    with_known_flag,
    filter_known_records,
)
from langcensus.plans.enrichment import (
    format_attributes,
    build_attribute_table,
    aggregate_bindings,
    merge_attributes,
)
from langcensus.plans.integrity import (
    binding_codes,
    record_codes,
    flag_sources_per_code,
)
from langcensus.plans.knowledge_graph import aggregate_graph_attributes, graph_inputs
from langcensus.plans.speakers import speaker_table, speaker_totals
from langcensus.sources.responses import flatten_bindings
from langcensus.sources.tables import read_table, read_tables


def profile_record_quality(records: DataFrame, codes: DataFrame) -> DataFrame:
    """Count records, duplicates, invalid populations and missing names per cleaned code, including invalid codes."""
    issue_conditions = {
        "bad_populations": ~is_decimal("population_pgac"),
        "negative_populations": is_negative("population_pgac"),
        "nameless": null_if_empty("primary_language_name").isNull(),
    }
    distinct_records = records.groupBy(records.columns).agg(count("*").alias("copies"))
    return (
        with_known_flag(distinct_records, codes)
        .groupBy(col("iso639_3").alias("code"), "known")
        .agg(
            F.sum("copies").alias("records"),
            F.sum(col("copies") - 1).alias("repeats"),
            *(
                F.sum(when(condition, col("copies")).otherwise(0)).alias(name)
                for name, condition in issue_conditions.items()
            ),
        )
    )


def measure_duplicate_inflation(records: DataFrame, codes: DataFrame) -> DataFrame:
    """Compare speaker totals before and after deduplication for each known code with duplicate records."""
    distinct_records = records.groupBy(records.columns).agg(count("*").alias("copies"))
    distinct_records = checkpoint(
        distinct_records.select("rol3", "population_pgac", "copies")
    )
    return (
        filter_known_records(distinct_records.where("copies > 1"), codes)
        .groupBy("iso639_3")
        .agg(F.sum(col("copies") - 1).alias("repeats"))
        .join(speaker_totals(records, codes), "iso639_3")
        .join(
            speaker_totals(distinct_records, codes).toDF("iso639_3", "without_repeats"),
            "iso639_3",
        )
        .withColumn("excess", try_subtract("speaker_count", "without_repeats"))
    )


def compare_attributes(
    service_attributes: DataFrame, dump_attributes: DataFrame
) -> DataFrame:
    """For each attribute, count the codes whose values match, differ or are present in only one table."""
    combined = labelled_union(
        "source", {"service": service_attributes, "dump": dump_attributes}
    )
    values = (
        combined.unpivot(["source", "iso639_3"], None, "field", "value")
        .where("value != ''")
        .groupBy("iso639_3", "field")
        .pivot("source", ["service", "dump"])
        .agg(F.max("value"))
    )
    return values.groupBy("field").agg(
        count_if(col("service") == col("dump")).alias("equal"),
        count_if(col("service") != col("dump")).alias("different"),
        count_if(isnull("dump")).alias("service_only"),
        count_if(isnull("service")).alias("dump_only"),
    )


def catalogue_names(catalogue: DataFrame) -> DataFrame:
    """Return the code and normalised ``name`` (nullable) of each entry with a valid code."""
    names = catalogue.select(
        normalise_entry_code().alias("iso639_3"), normalise_name("name").alias("name")
    )
    return names.where(is_valid_code("iso639_3"))


def compare_names(
    catalogue: DataFrame, names_by_source: dict[str, DataFrame]
) -> DataFrame:
    """Return known codes whose name in a source matches none of their catalogue names.

    Each source has one ``source_name`` per code. Rows are pre-aggregated by code and normalised
    name to avoid skew, so a code with many entries is never collected in a single task.
    """
    source_names = labelled_union("source", names_by_source).select(
        "iso639_3",
        normalise_name("source_name").alias("name"),
        struct("source", "source_name").alias("claim"),
    )
    name_variants = (
        catalogue_names(catalogue)
        .unionByName(source_names.where("name IS NOT NULL"), allowMissingColumns=True)
        .groupBy("iso639_3", "name")
        .agg(
            bool_or(isnull("claim")).alias("catalogued"),
            collect_list("claim").alias("claims"),
        )
    )
    in_catalogue = col("catalogued")
    mismatches_by_code = name_variants.groupBy("iso639_3").agg(
        bool_or(in_catalogue).alias("known"),
        count_if(in_catalogue & isnotnull("name")).alias("catalogue_names"),
        flatten(collect_list(when(~in_catalogue, col("claims")))).alias("claims"),
    )
    return mismatches_by_code.where("known").select(
        "iso639_3", inline("claims"), "catalogue_names"
    )


def suggest_codes(records: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Suggest codes for records without a known code by matching their normalised names to the catalogue.

    Names with no exact match fall back to fuzzy matches at an edit distance of one.
    """
    unresolved_names = checkpoint(
        with_known_flag(records, broadcast_known_codes(catalogue))
        .where("NOT known")
        .groupBy(normalise_name("primary_language_name").alias("name"))
        .agg(count("*").alias("records"))
        .where("name IS NOT NULL")
    )
    candidates = checkpoint(
        catalogue_names(catalogue).where("name IS NOT NULL").distinct()
    )
    candidate_names = candidates.select("name").distinct()

    exact_matches = unresolved_names.join(candidates, "name").withColumn(
        "distance", lit(0)
    )
    unmatched_names = unresolved_names.select("name").join(
        candidate_names, "name", "anti"
    )
    similar_names = one_edit_join(unmatched_names, candidate_names.toDF("spelling"))
    fuzzy_matches = (
        lookup_join(candidates.toDF("iso639_3", "spelling"), similar_names, "spelling")
        .select("name", "iso639_3")
        .distinct()
        .join(unresolved_names, "name")
        .withColumn("distance", lit(1))
    )
    return exact_matches.unionByName(fuzzy_matches).select(
        "name", "iso639_3", "distance", "records"
    )


def count_missing_data(
    catalogue: DataFrame, records: DataFrame, bindings: DataFrame
) -> DataFrame:
    """Count entries with missing status, coordinates, speakers or attributes per macroarea."""
    raw_codes = records.select("rol3").distinct()
    source_flags = flag_sources_per_code(
        {"speakers": record_codes(raw_codes), "attributes": binding_codes(bindings)}
    )
    entries = catalogue.withColumn("iso639_3", normalise_entry_code()).join(
        broadcast(source_flags), "iso639_3", "left"
    )
    no_speakers, no_attributes = (
        ~col(source).eqNullSafe(True) for source in ("speakers", "attributes")
    )
    return entries.groupBy("macroareas").agg(
        count("*").alias("entries"),
        count_if(isnull("status")).alias("no_status"),
        count_if(isnull("latitude") | isnull("longitude")).alias("no_place"),
        count_if(no_speakers).alias("no_speakers"),
        count_if(no_attributes).alias("no_attributes"),
        count_if(no_speakers & no_attributes).alias("no_source"),
    )


def group_record_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per code how many people-group records are duplicates, have no name or count as zero speakers."""
    records, catalogue = read_tables(spark, data_dir, "people_groups", "languages")
    return profile_record_quality(records, broadcast_known_codes(catalogue))


def speaker_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much duplicate records inflate each language's speaker total."""
    records, catalogue = read_tables(spark, data_dir, "people_groups", "languages")
    return measure_duplicate_inflation(records, broadcast_known_codes(catalogue))


def attribute_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare lookup attributes with graph dump attributes before switching from one source to the other.

    Both sides are limited to catalogue codes. The lookup side is the flattened bindings, updated by the stored responses.
    """
    triples, labels, codes = graph_inputs(spark, data_dir)
    base_bindings = read_table(spark, data_dir, "lookup_bindings")
    response_bindings = flatten_bindings(spark, data_dir)
    lookup_attributes = merge_attributes(
        aggregate_bindings(base_bindings), aggregate_bindings(response_bindings)
    )
    return compare_attributes(
        format_attributes(lookup_attributes).join(codes, "iso639_3", "semi"),
        aggregate_graph_attributes(triples, labels, codes),
    )


def name_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find codes whose name in another source does not match the catalogue."""
    catalogue, records, bindings = read_tables(
        spark, data_dir, "languages", "people_groups", "lookup_bindings"
    )
    speakers = speaker_table(records, broadcast_known_codes(catalogue))
    names_by_source = {
        "speakers": speakers.selectExpr("iso639_3", "language_name AS source_name"),
        "enrichment": build_attribute_table(bindings).selectExpr(
            "iso639_3", "wd_label AS source_name"
        ),
    }
    return compare_names(catalogue, names_by_source)


def link_codeless_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest catalogue codes by exact or fuzzy name match for records with a missing, invalid or unknown code."""
    return suggest_codes(*read_tables(spark, data_dir, "people_groups", "languages"))


def source_gaps_by_macroarea(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per macroarea how many languages are missing a status, coordinates, speakers or attributes."""
    return count_missing_data(
        *read_tables(spark, data_dir, "languages", "people_groups", "lookup_bindings")
    )
