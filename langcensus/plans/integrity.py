"""Pre-load checks for source data that would violate the tables' key and column constraints."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, bool_or, col, count, count_if, inline, lit

from langcensus.functions.codes import is_valid_code
from langcensus.functions.columns import record
from langcensus.functions.numbers import rounded_percent
from langcensus.functions.paths import folder_name
from langcensus.operators.constraints import (
    missing_values,
    orphans,
    repeated_values,
    values_out_of_bounds,
)
from langcensus.operators.unions import labelled_union
from langcensus.plans.codes import broadcast_known_codes, with_record_code
from langcensus.plans.enrichment import fold_bindings
from langcensus.plans.knowledge_graph import HAS_CODE, statements
from langcensus.plans.speakers import aggregate_speakers
from langcensus.plans.tree import is_metadata_file
from langcensus.schemas import CATALOGUE, ENRICHMENT, SPEAKERS_32_BIT
from langcensus.sources.tables import read_table, read_tables


def record_codes(records: DataFrame) -> DataFrame:
    return with_record_code(records).select("iso639_3")


def binding_codes(bindings: DataFrame) -> DataFrame:
    return bindings.select(col("iso").alias("iso639_3"))


def flag_sources_per_code(sources: dict[str, DataFrame]) -> DataFrame:
    """Return one row per valid code in any source, with a boolean presence column for each source."""
    source_codes = labelled_union("source", sources).where(is_valid_code("iso639_3"))
    return source_codes.groupBy("iso639_3").agg(
        *(bool_or(col("source") == name).alias(name) for name in sources)
    )


def measure_coverage(codes: DataFrame, sources: dict[str, DataFrame]) -> DataFrame:
    """Return the count and percentage of known codes present in each source."""
    known_codes = flag_sources_per_code({"known": codes, **sources}).where("known")
    source_metrics = (
        record(
            source=lit(name), requested_codes=count("*"), matched_codes=count_if(name)
        )
        for name in sources
    )
    counts = known_codes.agg(array(*source_metrics).alias("sources")).select(
        inline("sources")
    )
    return counts.withColumn(
        "coverage_percent", rounded_percent("matched_codes", "requested_codes")
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate codes in the stored catalogue and duplicate glottocodes in the tree."""
    catalogue, files = read_tables(spark, data_dir, "languages", "tree_files")
    values = {
        "iso639_3": catalogue.select(col("iso639_3").alias("value")),
        "glottocode": files.where(is_metadata_file()).select(
            folder_name("path").alias("value")
        ),
    }
    return labelled_union(
        "column_name",
        {name: repeated_values(df, "value") for name, df in values.items()},
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find catalogue entries with a null in a required column."""
    return missing_values(read_table(spark, data_dir, "languages"), CATALOGUE)


def check_column_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find catalogue, speaker and enrichment values that exceed their declared column sizes."""
    tables = [
        (CATALOGUE, read_table(spark, data_dir, "languages")),
        (SPEAKERS_32_BIT, aggregate_speakers(spark, data_dir)),
        (ENRICHMENT, fold_bindings(spark, data_dir)),
    ]
    violations = {
        table.name: values_out_of_bounds(df, table).withColumnRenamed(
            table.key, "row_key"
        )
        for table, df in tables
    }
    return labelled_union("table_name", violations)


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find valid codes in people-group records and lookup results that are missing from the catalogue."""
    records, bindings, catalogue = read_tables(
        spark, data_dir, "people_groups", "lookup_bindings", "languages"
    )
    codes = broadcast_known_codes(catalogue)
    sources = {
        "people_groups": record_codes(records),
        "lookup_bindings": binding_codes(bindings),
    }
    return labelled_union(
        "source",
        {
            name: orphans(df.where(is_valid_code("iso639_3")), codes, "iso639_3")
            for name, df in sources.items()
        },
    )


def key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the percentage of catalogue codes covered by each source."""
    catalogue, records, bindings, triples = read_tables(
        spark,
        data_dir,
        "languages",
        "people_groups",
        "lookup_bindings",
        "graph_triples",
    )
    sources = {
        "people_groups": record_codes(records.select("rol3").distinct()),
        "lookup_bindings": binding_codes(bindings),
        "graph_triples": statements(triples, HAS_CODE, "entity", "iso639_3").select(
            "iso639_3"
        ),
    }
    return measure_coverage(broadcast_known_codes(catalogue), sources)
