"""Approximate profiles of large tables, using sketches to avoid shuffling every value."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, explode, percentile_approx

from langcensus.functions.codes import is_valid_code
from langcensus.functions.entries import distinct_countries
from langcensus.functions.numbers import is_decimal
from langcensus.operators.sketches import approx_distinct, frequent_rows
from langcensus.plans.codes import with_record_code
from langcensus.sources.tables import read_table

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
MIN_FREQUENT_SHARE = 0.001

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 500


def estimate_richness(catalogue: DataFrame) -> DataFrame:
    """Count entries and estimate distinct codes and names per country, plus a global row with a null country."""
    aggregations = [
        count("*").alias("entries"),
        approx_distinct("iso639_3").alias("distinct_codes"),
        approx_distinct("name").alias("distinct_names"),
    ]
    by_country = (
        catalogue.withColumn("country", explode(distinct_countries()))
        .groupBy("country")
        .agg(*aggregations)
    )
    return by_country.unionByName(
        catalogue.agg(*aggregations), allowMissingColumns=True
    )


def estimate_quantiles(records: DataFrame) -> DataFrame:
    """Count valid population values per valid code and estimate their 50th, 90th and 99th percentiles."""
    population = col("population_pgac").cast("double")
    quantiles = percentile_approx(
        population, list(QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        with_record_code(records.where(is_decimal("population_pgac")))
        .where(is_valid_code("iso639_3"))
        .groupBy("iso639_3")
        .agg(count("*").alias("records"), quantiles.alias("quantiles"))
        .select(
            "iso639_3",
            "records",
            *(
                col("quantiles")[index].alias(name)
                for index, name in enumerate(QUANTILES)
            )
        )
    )


def profile_properties(triples: DataFrame) -> DataFrame:
    """Count statements and estimate distinct subjects, objects and subject-object pairs per property."""
    return triples.groupBy("p").agg(
        count("*").alias("statements"),
        approx_distinct("s").alias("subjects"),
        approx_distinct("o").alias("objects"),
        approx_distinct("s", "o").alias("pairs"),
    )


def approx_richness_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct language codes and names per country and globally."""
    return estimate_richness(read_table(spark, data_dir, "languages"))


def approx_population_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of people-group population for each language."""
    return estimate_quantiles(read_table(spark, data_dir, "people_groups"))


def frequent_graph_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find property values that account for at least 0.1% of all triples, with estimated counts."""
    return frequent_rows(
        read_table(spark, data_dir, "graph_triples").select("p", "o"),
        MIN_FREQUENT_SHARE,
        "statements",
    )


def approx_graph_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate entity and value cardinality for each property in the graph dump."""
    return profile_properties(read_table(spark, data_dir, "graph_triples"))
