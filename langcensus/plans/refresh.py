"""Resumable end-to-end refresh job, from raw inputs to reports."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, count, count_if, lit

from langcensus.functions.entries import EXTINCT, NOT_ENDANGERED, has_status
from langcensus.operators.concurrency import run_concurrently
from langcensus.plans.catalogue import load_catalogue
from langcensus.plans.enrichment import load_enrichment
from langcensus.plans.reports import (
    explode_countries,
    with_preservation_coefficient,
    write_reports,
)
from langcensus.plans.speakers import load_speakers
from langcensus.plans.tree import ingest_files
from langcensus.schemas import CATALOGUE, ENRICHMENT, SPEAKERS
from langcensus.sources.tables import read_table
from langcensus.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

STAGES = ("catalogue", "speakers", "enrichment", "reports")


def refresh_warehouse(
    warehouse: Warehouse,
    data_dir: str,
    tree_dir: str | None = None,
    allow_empty: bool = True,
) -> list[str]:
    """Rebuild the catalogue, speaker and enrichment tables and the reports; return the stages that ran.

    Each stage commits its completion marker atomically with its table, so the markers stay consistent if
    a run is interrupted. An unfinished refresh with the same input paths is resumed; otherwise a new one
    starts. The catalogue loads first, then the three downstream stages run concurrently.
    """
    spark = warehouse.spark
    input_paths = [data_dir, tree_dir]

    def build_completion_marker(stage: str) -> dict:
        return {f"refresh.{stage}": input_paths}

    pending = [
        stage for stage in STAGES if warehouse.note(f"refresh.{stage}") != input_paths
    ]
    if not pending or "catalogue" in pending:
        pending = list(STAGES)
        files = (
            ingest_files(tree_dir, warehouse)
            if tree_dir
            else read_table(spark, data_dir, "tree_files")
        )
        markers = {
            f"refresh.{stage}": None for stage in STAGES
        } | build_completion_marker("catalogue")
        load_catalogue(files, warehouse, markers, allow_empty)
    else:
        log.info("continuing an unfinished refresh with: %s", ", ".join(pending))

    catalogue = warehouse.read(CATALOGUE.name)
    downstream_stages = {
        "speakers": lambda: load_speakers(
            read_table(spark, data_dir, "group_pages"),
            catalogue,
            warehouse,
            build_completion_marker("speakers"),
            allow_empty,
        ),
        "enrichment": lambda: load_enrichment(
            read_table(spark, data_dir, "lookup_responses"),
            catalogue,
            warehouse,
            build_completion_marker("enrichment"),
            allow_empty,
        ),
        "reports": lambda: write_reports(warehouse, build_completion_marker("reports")),
    }
    run_concurrently(
        spark, *(run for stage, run in downstream_stages.items() if stage in pending)
    )
    return pending


def compute_country_metrics(
    catalogue: DataFrame, speakers: DataFrame, enrichment: DataFrame
) -> DataFrame:
    """Count total, non-endangered and extinct languages per country, plus speaker and enrichment coverage.

    Only the join keys of the speaker and enrichment tables are broadcast (at most 17,576 codes each).
    """
    country_entries = explode_countries(catalogue)
    for flag, table in {"has_speakers": speakers, "has_attributes": enrichment}.items():
        country_entries = country_entries.join(
            broadcast(table.select("iso639_3", lit(True).alias(flag))),
            "iso639_3",
            "left",
        )
    counts = country_entries.groupBy("country").agg(
        count("*").alias("languages_in_total"),
        count_if(has_status(NOT_ENDANGERED)).alias("not_endangered"),
        count_if(has_status(EXTINCT)).alias("extinct"),
        count("has_speakers").alias("with_speakers"),
        count("has_attributes").alias("with_attributes"),
    )
    return with_preservation_coefficient(counts)


def full_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tree_dir: str | None = None,
    allow_empty: bool = True,
) -> DataFrame:
    """Rebuild catalogue, speakers, attributes and reports from raw inputs; return per-country metrics."""
    warehouse = Warehouse(spark, output_dir)
    refresh_warehouse(warehouse, data_dir, tree_dir, allow_empty)
    return compute_country_metrics(
        *(warehouse.read(table.name) for table in (CATALOGUE, SPEAKERS, ENRICHMENT))
    )
