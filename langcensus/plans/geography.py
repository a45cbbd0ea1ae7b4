"""Language endangerment by country, region and location."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    explode_outer,
    lit,
    posexplode_outer,
    size,
    sort_array,
)

from langcensus.functions.entries import (
    EXTINCT,
    distinct_countries,
    has_status,
    is_endangered,
)
from langcensus.functions.geo import (
    chord_to_km,
    grid_cell,
    has_valid_coordinates,
    unit_vector,
)
from langcensus.functions.numbers import rounded_ratio
from langcensus.operators.lineage import checkpoint
from langcensus.operators.nearest import nearest_join
from langcensus.operators.unions import labelled_union
from langcensus.plans.reports import aggregate_endangerment
from langcensus.sources.tables import read_table


def count_endemics(catalogue: DataFrame) -> DataFrame:
    """Count endemic (single-country) entries and endangered endemic entries per country."""
    is_endemic = col("is_endemic")
    counts = (
        catalogue.select(distinct_countries().alias("countries"), "status")
        .select(
            explode_outer("countries").alias("country"),
            (size("countries") == 1).alias("is_endemic"),
            "status",
        )
        .where("country IS NOT NULL")
        .groupBy("country")
        .agg(
            F.count("*").alias("total_languages"),
            count_if(is_endemic).alias("endemic"),
            count_if(is_endemic & is_endangered()).alias("endemic_endangered"),
        )
    )
    return counts.withColumn(
        "endemic_share", rounded_ratio("endemic", "total_languages")
    )


def compute_country_overlap(catalogue: DataFrame) -> DataFrame:
    """Compute the Jaccard similarity (``overlap``) of each pair of countries that share an entry.

    To avoid a self-join, entries are pre-aggregated by country set and pairs are generated only
    within each small set. A country's self-pair provides its total.
    """
    country_sets = catalogue.groupBy(
        sort_array(distinct_countries()).alias("countries")
    ).agg(F.count("*").alias("entries"), count_if(is_endangered()).alias("endangered"))
    remaining_countries = F.slice("countries", col("place") + 1, size("countries"))
    pairs = checkpoint(
        country_sets.select(
            "*", posexplode_outer("countries").alias("place", "country_a")
        )
        .withColumn("country_b", explode(remaining_countries))
        .groupBy("country_a", "country_b")
        .agg(
            F.sum("entries").alias("shared"),
            F.sum("endangered").alias("shared_endangered"),
        )
    )
    totals = pairs.where("country_a = country_b").select("country_a", "shared")
    return (
        pairs.where("country_a != country_b")
        .join(totals.toDF("country_a", "total_a"), "country_a")
        .join(totals.toDF("country_b", "total_b"), "country_b")
        .selectExpr(*pairs.columns, "shared / (total_a + total_b - shared) AS overlap")
    )


def roll_up_regions(catalogue: DataFrame) -> DataFrame:
    """Aggregate endangerment counts globally, per macroarea and per country within each macroarea.

    Subtotals are computed from entries rather than country totals to avoid double-counting cross-border languages.
    """
    counts = {
        "total_languages": F.count("*"),
        "endangered_languages": count_if(is_endangered()),
        "extinct_languages": count_if(has_status(EXTINCT)),
    }
    aggregations = [count.alias(name) for name, count in counts.items()]
    entry_countries = catalogue.withColumn("country", explode(distinct_countries()))
    by_macroarea = catalogue.groupBy("macroareas").agg(*aggregations)
    scopes = {
        "country": entry_countries.groupBy("macroareas", "country").agg(*aggregations),
        "macroarea": by_macroarea,
        "world": by_macroarea.agg(
            *(coalesce(F.sum(name), lit(0)).alias(name) for name in counts)
        ),
    }
    return labelled_union("scope", scopes)


def find_nearest_safe(catalogue: DataFrame) -> DataFrame:
    """Match each geolocated endangered entry to the nearest non-endangered entry by great-circle distance."""
    geolocated = catalogue.where(has_valid_coordinates())
    endangered = geolocated.where(is_endangered()).select(
        col("glottocode").alias("point"), *unit_vector()
    )
    non_endangered = geolocated.where(~is_endangered()).select(
        col("glottocode").alias("site"), *unit_vector()
    )
    return nearest_join(endangered, non_endangered).select(
        col("point").alias("glottocode"),
        col("site").alias("nearest_glottocode"),
        chord_to_km("distance").alias("distance_km"),
    )


def endemic_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the languages unique to each country and how many of them are endangered."""
    return count_endemics(read_table(spark, data_dir, "languages"))


def shared_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of countries that share languages and compute their Jaccard similarity."""
    return compute_country_overlap(read_table(spark, data_dir, "languages"))


def endangerment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report endangerment globally, per macroarea and per country within each macroarea."""
    return roll_up_regions(read_table(spark, data_dir, "languages"))


def endangerment_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate language density and endangerment on a one-degree grid."""
    return aggregate_endangerment(
        read_table(spark, data_dir, "languages").where(has_valid_coordinates()),
        *grid_cell()
    )


def nearest_safe_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each endangered language's nearest non-endangered neighbour, a possible target of language shift."""
    return find_nearest_safe(read_table(spark, data_dir, "languages"))
