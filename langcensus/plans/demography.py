"""Speaker distribution by language, endangerment status and country.

``totals`` is always the output of ``get_valid_totals``: one speaker count per known code, so at most
17,576 rows. This bounds the size of its broadcasts and of any window or median over a group's codes.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    median,
    row_number,
)

from langcensus.functions.codes import normalise_entry_code, is_valid_code
from langcensus.functions.columns import most_frequent
from langcensus.functions.entries import LIVING_ENDANGERED, distinct_countries
from langcensus.plans.codes import broadcast_known_codes
from langcensus.plans.speakers import get_valid_totals
from langcensus.sources.tables import read_tables

WATCHLIST_LENGTH = 5


def speakers_per_status(catalogue: DataFrame, totals: DataFrame) -> DataFrame:
    """Return the number of distinct known codes and their total and median speaker count per status."""
    codes = (
        catalogue.select("status", normalise_entry_code().alias("iso639_3"))
        .where(is_valid_code("iso639_3"))
        .distinct()
    )
    return (
        codes.join(broadcast(totals), "iso639_3", "left")
        .groupBy("status")
        .agg(
            count("*").alias("codes"),
            count("speaker_count").alias("codes_with_speakers"),
            coalesce(F.sum("speaker_count"), lit(0)).alias("total_speakers"),
            median("speaker_count").alias("median_speakers"),
        )
    )


def explode_totals_by_country(entries: DataFrame, totals: DataFrame) -> DataFrame:
    """Return one row per country and code with speakers. Each country gets the code's full speaker count."""
    coded_entries = entries.withColumn("iso639_3", normalise_entry_code())
    with_speakers = coded_entries.join(
        broadcast(totals.where("speaker_count > 0")), "iso639_3"
    )
    return with_speakers.select(
        explode(distinct_countries()).alias("country"), "iso639_3", "speaker_count"
    ).distinct()


def diversity_per_country(catalogue: DataFrame, totals: DataFrame) -> DataFrame:
    """Compute Greenberg's diversity index per country: 1 minus the sum of squared language shares."""
    speakers = col("speaker_count")
    decimal_count = speakers.cast("decimal(19,0)")
    all_pairs = F.sum(decimal_count) * F.sum(decimal_count)
    same_language_pairs = F.sum(decimal_count * decimal_count)
    return (
        explode_totals_by_country(catalogue, totals)
        .groupBy("country")
        .agg(
            count("*").alias("codes"),
            F.sum(speakers).alias("speakers"),
            most_frequent("iso639_3", "speaker_count")["value"].alias("largest_code"),
            (
                (all_pairs - same_language_pairs).cast("double")
                / all_pairs.cast("double")
            ).alias("diversity"),
        )
    )


def smallest_living_languages(
    catalogue: DataFrame, totals: DataFrame, limit: int = WATCHLIST_LENGTH
) -> DataFrame:
    """Return up to ``limit`` living endangered languages with the fewest speakers per country."""
    position = row_number().over(
        Window.partitionBy("country").orderBy("speaker_count", "iso639_3")
    )
    living = explode_totals_by_country(
        catalogue.where(col("status").isin(*LIVING_ENDANGERED)), totals
    )
    ranked = living.select(
        "country", position.alias("position"), "iso639_3", "speaker_count"
    )
    return ranked.where(col("position") <= limit)


def concentration_curve(totals: DataFrame) -> DataFrame:
    """Rank languages with speakers by descending count and compute their share and cumulative share."""
    rank_window = Window.orderBy(desc("speaker_count"), "iso639_3")
    running_total, grand_total = (
        F.sum("speaker_count").over(
            rank_window.rowsBetween(Window.unboundedPreceding, frame_end)
        )
        for frame_end in (Window.currentRow, Window.unboundedFollowing)
    )
    return totals.where("speaker_count > 0").select(
        "iso639_3",
        "speaker_count",
        row_number().over(rank_window).cast("bigint").alias("position"),
        (col("speaker_count") / grand_total).alias("share"),
        (running_total / grand_total).alias("cumulative_share"),
    )


def _read_catalogue_and_totals(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    catalogue, records = read_tables(spark, data_dir, "languages", "people_groups")
    return catalogue, get_valid_totals(records, broadcast_known_codes(catalogue))


def speakers_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total and median speaker count for each endangerment status."""
    return speakers_per_status(*_read_catalogue_and_totals(spark, data_dir))


def country_speaker_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability that two random speakers in each country speak different languages."""
    return diversity_per_country(*_read_catalogue_and_totals(spark, data_dir))


def country_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the five living endangered languages with the fewest speakers for each country."""
    return smallest_living_languages(*_read_catalogue_and_totals(spark, data_dir))


def speaker_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each language's share and cumulative share of all speakers, ranked largest first."""
    _, totals = _read_catalogue_and_totals(spark, data_dir)
    return concentration_curve(totals)
