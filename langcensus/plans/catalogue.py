"""Build the language catalogue from the tree of metadata files."""

import logging
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    isnotnull,
    isnull,
    struct,
    when,
)

from langcensus.functions.numbers import double_or_null, is_decimal
from langcensus.operators.constraints import broken_rules, repeated_values
from langcensus.operators.joins import lookup_join
from langcensus.operators.lineage import checkpoint
from langcensus.plans.tree import LIST_COLUMNS, catalogue_candidates, ingest_files
from langcensus.schemas import CATALOGUE
from langcensus.sources.csv_files import read_csv
from langcensus.sources.loading import reload_table
from langcensus.sources.tables import read_table, read_tables
from langcensus.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

EXPORT_PATH = "exports/catalogue"
QUARANTINE_TABLE = "quarantine/catalogue"
SHARED_CODES_TABLE = "audits/shared_codes"
CODE_SOURCES = ("languages", "loaded", "exported")

_COORDINATES = ("latitude", "longitude")


def validate_files(files: DataFrame) -> DataFrame:
    """Extract catalogue rows as strings and validate them, setting a rejection ``reason`` on invalid rows.

    ``extracted`` is false for files too malformed to produce a row. If several otherwise valid rows
    share a glottocode, all are rejected because the correct one cannot be determined.
    """
    coordinate_errors = (
        when(isnotnull(column) & ~is_decimal(column), f"{column} is not a number")
        for column in _COORDINATES
    )
    candidates = checkpoint(
        catalogue_candidates(files).withColumns(
            {
                "extracted": isnull("reason"),
                "reason": coalesce(
                    "reason", broken_rules(CATALOGUE, *coordinate_errors)
                ),
            }
        )
    )
    duplicate_keys = repeated_values(candidates.where("reason IS NULL"), CATALOGUE.key)
    reason = coalesce(
        "reason",
        when(isnotnull("occurrences"), "glottocode is shared by several files"),
    )
    return (
        lookup_join(candidates, duplicate_keys, CATALOGUE.key, "left")
        .withColumn("reason", reason)
        .drop("occurrences")
    )


def get_valid_rows(validated_df: DataFrame) -> DataFrame:
    """Return the rows that passed :func:`validate_files`, with coordinates cast to double."""
    valid_df = validated_df.where("reason IS NULL").select(*CATALOGUE.columns)
    return valid_df.withColumns(
        {column: double_or_null(column) for column in _COORDINATES}
    )


def load_catalogue(
    files: DataFrame,
    warehouse: Warehouse,
    notes: Mapping[str, Any] | None = None,
    allow_empty: bool = True,
) -> DataFrame:
    """Export all extracted rows, quarantine the invalid ones and overwrite the catalogue with the valid ones.

    Tables that reference the catalogue are truncated in the same step. A tree with no valid rows
    empties the catalogue, or is rejected if ``allow_empty`` is false.
    """
    validated_df = validate_files(files)
    valid_df = get_valid_rows(validated_df)
    side_outputs = {
        EXPORT_PATH: validated_df.where("extracted").select(*CATALOGUE.columns),
        QUARANTINE_TABLE: validated_df.where("reason IS NOT NULL").select(
            "path", "reason", *CATALOGUE.columns
        ),
        SHARED_CODES_TABLE: repeated_values(valid_df, "iso639_3"),
    }
    reload_table(
        warehouse,
        CATALOGUE,
        valid_df,
        allow_empty=allow_empty,
        by_products=side_outputs,
        notes=notes,
    )
    log.info(
        "%d codes are shared by several entries; see %s",
        warehouse.row_count(SHARED_CODES_TABLE),
        SHARED_CODES_TABLE,
    )
    return warehouse.read(CATALOGUE.name)


def read_catalogue_csv(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read an exported catalogue. Empty CSV fields are ambiguous: they become ``''`` in list columns, else null."""
    return read_csv(spark, paths, CATALOGUE.schema).fillna("", LIST_COLUMNS)


def read_exported_catalogue(warehouse: Warehouse) -> DataFrame:
    """Read the CSV files at ``exports/catalogue`` as strings, since they are unvalidated and may be written externally."""
    schema = ", ".join(f"{column} string" for column in CATALOGUE.columns)
    return read_csv(warehouse.spark, f"{warehouse.root}/{EXPORT_PATH}", schema)


def read_catalogue_source(
    warehouse: Warehouse, data_dir: str, codes_from: str
) -> DataFrame:
    """Read one of ``CODE_SOURCES``: the ``languages`` input table, or the warehouse's loaded or exported catalogue."""
    if codes_from not in CODE_SOURCES:
        raise ValueError(f"codes_from must be one of {CODE_SOURCES}")
    if codes_from == "languages":
        return read_table(warehouse.spark, data_dir, "languages")
    return (
        warehouse.read(CATALOGUE.name)
        if codes_from == "loaded"
        else read_exported_catalogue(warehouse)
    )


def diff_catalogues(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the entries that were added, removed or changed, with the columns that differ."""
    columns = [column for column in CATALOGUE.columns if column != CATALOGUE.key]
    before, after = col("old"), col("new")
    joined = old.select(CATALOGUE.key, struct(columns).alias("old")).join(
        new.select(CATALOGUE.key, struct(columns).alias("new")), CATALOGUE.key, "full"
    )
    changed_columns = concat_ws(
        ",",
        *(
            when(~before[column].eqNullSafe(after[column]), column)
            for column in columns
        ),
    )
    return joined.where(~before.eqNullSafe(after)).select(
        CATALOGUE.key,
        when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .otherwise("changed")
        .alias("change"),
        when(before.isNull() | after.isNull(), "")
        .otherwise(changed_columns)
        .alias("changed_columns"),
        before["status"].alias("old_status"),
        after["status"].alias("new_status"),
    )


def build_catalogue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tree_dir: str | None = None,
    allow_empty: bool = True,
) -> DataFrame:
    """Build, validate, export and load the catalogue from ``tree_files`` or the directories under ``tree_dir``."""
    warehouse = Warehouse(spark, output_dir)
    files = (
        ingest_files(tree_dir, warehouse)
        if tree_dir
        else read_table(spark, data_dir, "tree_files")
    )
    return load_catalogue(files, warehouse, allow_empty=allow_empty)


def catalogue_csv_handoff(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the stored catalogue as CSV for downstream jobs, and return it as they will read it."""
    warehouse = Warehouse(spark, output_dir)
    warehouse.publish({EXPORT_PATH: read_table(spark, data_dir, "languages")})
    return read_catalogue_csv(spark, warehouse.locations(EXPORT_PATH))


def catalogue_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries that a reload from the tree would add, remove or change in the stored catalogue."""
    current_catalogue, files = read_tables(spark, data_dir, "languages", "tree_files")
    return diff_catalogues(current_catalogue, get_valid_rows(validate_files(files)))
