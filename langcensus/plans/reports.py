"""Standard reports on language counts, geographic distribution and endangerment."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_if, desc_nulls_first, lit, rank

from langcensus.functions.entries import STATUS_COLUMNS, is_endangered
from langcensus.functions.numbers import rounded_ratio
from langcensus.operators.lineage import checkpoint
from langcensus.operators.unions import labelled_union
from langcensus.schemas import CATALOGUE
from langcensus.sources.tables import read_table
from langcensus.sources.warehouse import Warehouse

# Both views are defined in SQL because Spark re-resolves SQL views each time they are queried.
LANGUAGE_COUNTRIES_VIEW = """
    SELECT glottocode, name, level, trim(item) AS country, macroareas, latitude, longitude, iso639_3, status
    FROM {catalogue} LATERAL VIEW explode(split(nullif(countries, ''), ',')) AS item
"""

_STATUS_COUNTS = ", ".join(
    f"count_if(status = '{status}') AS {column}"
    for column, status in STATUS_COLUMNS.items()
)

PRESERVATION_MONITOR_VIEW = f"""
    SELECT *, double(round(CAST(not_endangered AS decimal(19, 0)) / languages_in_total, 3))
              AS preservation_coefficient
    FROM (SELECT country, {_STATUS_COUNTS}, count(*) AS languages_in_total
          FROM {{language_countries}} GROUP BY country)
"""

# Maps each published report to its language count column.
REPORTS = {
    "language_count": "language_count",
    "languages_by_status": "language_count",
    "languages_by_macroarea": "language_count",
    "endangerment_by_macroarea": "total_languages",
    "countries_by_richness": "languages_in_total",
    "countries_by_preservation": "languages_in_total",
    "countries_by_extinction": "languages_in_total",
}


def count_entries(catalogue: DataFrame, *group_cols: str) -> DataFrame:
    """Compute ``language_count`` per group. Null and ``''`` are separate groups, and lists are not split."""
    return catalogue.groupBy(*group_cols).agg(count("*").alias("language_count"))


def aggregate_endangerment(entries: DataFrame, *group_cols: str | Column) -> DataFrame:
    """Compute total and endangered counts per group, and their ratio. Null statuses count only in the total."""
    counts = entries.groupBy(*group_cols).agg(
        count("*").alias("total_languages"),
        count_if(is_endangered()).alias("endangered_languages"),
    )
    return with_endangerment_coefficient(counts)


def with_endangerment_coefficient(counts: DataFrame) -> DataFrame:
    return counts.withColumn(
        "endangerment_coefficient",
        rounded_ratio("endangered_languages", "total_languages"),
    )


def with_preservation_coefficient(counts: DataFrame) -> DataFrame:
    return counts.withColumn(
        "preservation_coefficient",
        rounded_ratio("not_endangered", "languages_in_total"),
    )


def explode_countries(catalogue: DataFrame) -> DataFrame:
    """Explode each entry's country list into one row per item, keeping duplicate and empty items."""
    return catalogue.sparkSession.sql(LANGUAGE_COUNTRIES_VIEW, catalogue=catalogue)


def summarise_country_statuses(catalogue: DataFrame) -> DataFrame:
    """Count each country's languages by status and compute the share that is not endangered.

    The status counts need not add up to the total, which includes null and unknown statuses.
    """
    return catalogue.sparkSession.sql(
        PRESERVATION_MONITOR_VIEW, language_countries=explode_countries(catalogue)
    )


def rank_macroareas(catalogue: DataFrame) -> DataFrame:
    """Rank macroareas by their share of endangered languages."""
    return _rank_regions(
        aggregate_endangerment(catalogue, "macroareas"),
        "macroareas",
        "endangerment_coefficient",
    )


def rank_by_richness(country_summary: DataFrame) -> DataFrame:
    """Rank the output of :func:`summarise_country_statuses` by language count."""
    return _rank_regions(country_summary, "country", "languages_in_total")


def rank_by_preservation(country_summary: DataFrame) -> DataFrame:
    """Rank the output of :func:`summarise_country_statuses` by non-endangered share, then by language count."""
    return _rank_regions(
        country_summary, "country", "preservation_coefficient", "languages_in_total"
    )


def rank_by_extinction(country_summary: DataFrame) -> DataFrame:
    """Rank the countries from :func:`summarise_country_statuses` by share of extinct languages."""
    extinction_ratio = rounded_ratio("extinct", "languages_in_total").alias(
        "extinction_coefficient"
    )
    country_ratios = country_summary.select(
        "country", "extinct", "languages_in_total", extinction_ratio
    )
    return _rank_regions(country_ratios, "country", "extinction_coefficient")


def _rank_regions(regions: DataFrame, name_col: str, *metric_cols: str) -> DataFrame:
    """Rank and sort regions by ``metric_cols`` descending. Ties share a rank and are sorted by ``name_col``.

    The unpartitioned window only processes one aggregated row per country or macroarea, never individual entries.
    """
    rank_window = Window.orderBy(*map(desc_nulls_first, metric_cols))
    return regions.withColumn("rank", rank().over(rank_window).cast("bigint")).orderBy(
        "rank", name_col
    )


def define_views(spark: SparkSession, catalogue_table: str = CATALOGUE.name) -> None:
    """Define ``language_countries`` on the named table or view, and ``preservation_monitor`` on that."""
    for name, query in {
        "language_countries": LANGUAGE_COUNTRIES_VIEW.format(catalogue=catalogue_table),
        "preservation_monitor": PRESERVATION_MONITOR_VIEW.format(
            language_countries="language_countries"
        ),
    }.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {query}")


def write_reports(warehouse: Warehouse, notes: Mapping[str, Any] | None = None) -> None:
    """Define the views on the warehouse's catalogue and overwrite all seven ``reports/...`` tables in one commit."""
    warehouse.expose(CATALOGUE.name)
    define_views(warehouse.spark)
    catalogue = warehouse.read(CATALOGUE.name)
    country_summary = checkpoint(summarise_country_statuses(catalogue))
    reports = {
        "language_count": count_entries(catalogue),
        "languages_by_status": count_entries(catalogue, "status"),
        "languages_by_macroarea": count_entries(catalogue, "macroareas"),
        "endangerment_by_macroarea": rank_macroareas(catalogue),
        "countries_by_richness": rank_by_richness(country_summary),
        "countries_by_preservation": rank_by_preservation(country_summary),
        "countries_by_extinction": rank_by_extinction(country_summary),
    }
    warehouse.publish(
        {f"reports/{name}": report for name, report in reports.items()}, notes
    )


def summarise_reports(warehouse: Warehouse) -> DataFrame:
    """Return the row count and total language count of each published report."""
    report_metrics = {
        name: warehouse.read(f"reports/{name}").agg(
            count("*").alias("row_count"),
            coalesce(F.sum(column), lit(0)).alias("languages_counted"),
        )
        for name, column in REPORTS.items()
    }
    return labelled_union("report", report_metrics)


def language_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the entries of the catalogue."""
    return count_entries(read_table(spark, data_dir, "languages"))


def languages_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count languages by endangerment status."""
    return count_entries(read_table(spark, data_dir, "languages"), "status")


def languages_by_macroarea(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count languages by macroarea, treating a list of several macroareas as its own group."""
    return count_entries(read_table(spark, data_dir, "languages"), "macroareas")


def endangerment_by_macroarea(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank macroareas by their share of endangered languages."""
    return rank_macroareas(read_table(spark, data_dir, "languages"))


def language_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Define and return the SQL view with one row per language and listed country."""
    return _read_view(spark, data_dir, "language_countries")


def preservation_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Define and return the SQL view with status counts and the share of non-endangered languages per country."""
    return _read_view(spark, data_dir, "preservation_monitor")


def _read_view(spark: SparkSession, data_dir: str, view_name: str) -> DataFrame:
    read_table(spark, data_dir, "languages").createOrReplaceTempView("languages")
    define_views(spark, "languages")
    return spark.table(view_name)


def countries_by_richness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries by their number of languages."""
    return rank_by_richness(
        summarise_country_statuses(read_table(spark, data_dir, "languages"))
    )


def countries_by_preservation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries by their share of non-endangered languages, then by their number of languages."""
    return rank_by_preservation(
        summarise_country_statuses(read_table(spark, data_dir, "languages"))
    )


def countries_by_extinction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries by their share of extinct languages."""
    return rank_by_extinction(
        summarise_country_statuses(read_table(spark, data_dir, "languages"))
    )


def publish_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recreate the catalogue table from all stored entries, define its views and write all reports."""
    warehouse = Warehouse(spark, output_dir)
    warehouse.publish(
        {
            CATALOGUE.name: read_table(spark, data_dir, "languages").selectExpr(
                *CATALOGUE.casts
            )
        }
    )
    write_reports(warehouse)
    return summarise_reports(warehouse)
