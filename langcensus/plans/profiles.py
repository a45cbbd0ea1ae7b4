"""Join the catalogue with per-language data from the other sources."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count

from langcensus.functions.codes import normalise_entry_code, is_valid_code
from langcensus.functions.numbers import rounded_ratio
from langcensus.functions.text import empty_if_null
from langcensus.operators.joins import lookup_join
from langcensus.plans.codes import broadcast_known_codes
from langcensus.plans.enrichment import (
    build_attribute_table,
    last_valid,
    clean_bindings,
)
from langcensus.plans.reports import (
    count_entries,
    aggregate_endangerment,
    with_endangerment_coefficient,
)
from langcensus.plans.speakers import speaker_table
from langcensus.sources.tables import read_tables
from langcensus.sources.warehouse import Warehouse

PROFILES_TABLE = "language_profiles"


def join_profiles(
    catalogue: DataFrame, speakers: DataFrame, attributes: DataFrame
) -> DataFrame:
    """Left join catalogue entries to speakers and attributes by code, leaving nulls where a source has no match."""
    entries = catalogue.select(
        "glottocode", "name", "status", normalise_entry_code().alias("iso639_3")
    )
    code_profiles = speakers.join(attributes, "iso639_3", "full")
    return lookup_join(entries, code_profiles, "iso639_3", "left").select(
        *entries.columns, *code_profiles.columns[1:]
    )


def crosstab_status_and_stage(catalogue: DataFrame, bindings: DataFrame) -> DataFrame:
    """Count entries by catalogue status and EGIDS stage (``''`` if missing), with their share of the status total."""
    egids_bindings = clean_bindings(bindings).where("egids_status IS NOT NULL")
    egids_by_code = egids_bindings.groupBy("iso639_3").agg(last_valid("egids_status"))
    counts = (
        count_entries(
            catalogue.withColumn("iso639_3", normalise_entry_code()),
            "iso639_3",
            "status",
        )
        .join(egids_by_code, "iso639_3", "left")
        .groupBy("status", empty_if_null("egids_status").alias("egids_status"))
        .agg(F.sum("language_count").alias("entries"))
    )
    status_total = F.sum("entries").over(Window.partitionBy("status"))
    return counts.withColumn("share_of_status", rounded_ratio("entries", status_total))


def endangerment_per_script(catalogue: DataFrame, bindings: DataFrame) -> DataFrame:
    """Return code counts, entry counts and the endangered share per writing system (null if none is recorded).

    Entries are pre-aggregated by valid code, which makes that side of the join small enough to broadcast.
    """
    scripts = (
        clean_bindings(bindings)
        .select("iso639_3", col("script").alias("writing_system"))
        .dropna()
        .distinct()
    )
    counts_by_code = aggregate_endangerment(
        catalogue.withColumn("iso639_3", normalise_entry_code()).where(
            is_valid_code("iso639_3")
        ),
        "iso639_3",
    )
    codes_without_script = counts_by_code.join(
        scripts.select("iso639_3").distinct(), "iso639_3", "anti"
    )
    counts = (
        scripts.join(broadcast(counts_by_code), "iso639_3")
        .unionByName(codes_without_script, allowMissingColumns=True)
        .groupBy("writing_system")
        .agg(
            count("*").alias("codes"),
            F.sum("total_languages").alias("total_languages"),
            F.sum("endangered_languages").alias("endangered_languages"),
        )
    )
    return with_endangerment_coefficient(counts)


def language_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a denormalised table of catalogue entries, speakers and graph attributes."""
    catalogue, records, bindings = read_tables(
        spark, data_dir, "languages", "people_groups", "lookup_bindings"
    )
    profiles = join_profiles(
        catalogue,
        speaker_table(records, broadcast_known_codes(catalogue)),
        build_attribute_table(bindings),
    )
    warehouse = Warehouse(spark, output_dir)
    warehouse.publish({PROFILES_TABLE: profiles})
    return warehouse.read(PROFILES_TABLE)


def status_vs_egids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the catalogue's endangerment status with the graph's finer-grained EGIDS stage."""
    return crosstab_status_and_stage(
        *read_tables(spark, data_dir, "languages", "lookup_bindings")
    )


def endangerment_by_script(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare endangerment across writing systems, including languages with none recorded."""
    return endangerment_per_script(
        *read_tables(spark, data_dir, "languages", "lookup_bindings")
    )
