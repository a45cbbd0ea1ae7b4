"""Endangerment history derived from the stored catalogue and its revisions."""

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    lead,
    lit,
    months_between,
    sequence,
    struct,
    trim,
    trunc,
    unix_micros,
)

from langcensus.functions.entries import (
    EXTINCT,
    NOT_ENDANGERED,
    split_countries,
    has_status,
)
from langcensus.functions.times import utc_day
from langcensus.operators.joins import find_hot_keys
from langcensus.operators.timelines import Timelines
from langcensus.plans.reports import with_preservation_coefficient
from langcensus.plans.revisions import as_versions, get_latest_versions
from langcensus.sources.tables import read_tables
from langcensus.sources.warehouse import Warehouse

STATUS_HISTORY_TABLE = "status_history"
FIRST_MONTH = datetime.date(2024, 1, 1)
MONTHS = 24

_MIN_TIMESTAMP = -(2**63)


def _union_versions(
    catalogue: DataFrame, revisions: DataFrame, *extra_columns: str
) -> DataFrame:
    columns = ["glottocode", "revised_at", "revision_id", "deleted", *extra_columns]
    return as_versions(catalogue).select(columns).union(revisions.select(columns))


def status_changes(catalogue: DataFrame, revisions: DataFrame) -> Timelines:
    """Return each entry's inserts, deletes and status changes, with the prior state in ``previous``.

    If an entry has several revisions with the same timestamp, only the last is kept.
    """
    states = get_latest_versions(
        _union_versions(catalogue, revisions, "status"), "revised_at"
    ).withColumn("position", coalesce(unix_micros("revised_at"), lit(_MIN_TIMESTAMP)))
    state = struct("deleted", "status")
    timelines = Timelines.of(
        states, "glottocode", "position", find_hot_keys(revisions, "glottocode")
    )
    return timelines.with_previous("previous", state).where(
        ~col("previous").eqNullSafe(state)
    )


def status_periods(catalogue: DataFrame, revisions: DataFrame) -> DataFrame:
    """Build SCD Type 2 status periods. The stored state has a null start and the current state a null end."""
    periods = (
        status_changes(catalogue, revisions)
        .with_next("following", struct("revised_at"))
        .where(~col("deleted"))
        .with_row_number("period_no")
    )
    return periods.rows.selectExpr(
        "glottocode",
        "int(period_no) AS period_no",
        "status",
        "revised_at AS valid_from",
        "following.revised_at AS valid_to",
    )


def count_transitions(catalogue: DataFrame, revisions: DataFrame) -> DataFrame:
    """Count occurrences and distinct entries for each direct status transition."""
    transitions = status_changes(catalogue, revisions).rows.where(
        "NOT deleted AND NOT previous.deleted"
    )
    return transitions.groupBy(
        col("previous.status").alias("from_status"), col("status").alias("to_status")
    ).agg(
        count("*").alias("transitions"), count_distinct("glottocode").alias("entries")
    )


def monthly_preservation(
    catalogue: DataFrame,
    revisions: DataFrame,
    first_month: datetime.date = FIRST_MONTH,
    num_months: int = MONTHS,
) -> DataFrame:
    """Compute language counts and the preservation coefficient per country at the end of each UTC month.

    To avoid materialising monthly catalogue snapshots, versions are deduplicated to at most one per
    entry and month, then aggregated by validity interval. Only the aggregated counts are exploded
    into monthly rows.
    """
    start = lit(first_month)
    month_offset = months_between(trunc(utc_day("revised_at"), "month"), start).cast(
        "int"
    )
    versions = _union_versions(catalogue, revisions, "countries", "status").withColumn(
        "since", greatest(month_offset, lit(0))
    )
    end_offset = lead("since", default=num_months).over(
        Window.partitionBy("glottocode").orderBy("since")
    )
    interval_counts = (
        get_latest_versions(versions.where(col("since") < num_months), "since")
        .withColumn("until", end_offset)
        .where("NOT deleted")
        .withColumn("item", explode(split_countries()))
        .groupBy(trim("item").alias("country"), "since", "until")
        .agg(
            count("*").alias("languages_in_total"),
            count_if(has_status(NOT_ENDANGERED)).alias("not_endangered"),
            count_if(has_status(EXTINCT)).alias("extinct"),
        )
    )
    monthly_counts = (
        interval_counts.withColumn(
            "number", explode(sequence("since", col("until") - 1))
        )
        .groupBy(add_months(start, "number").alias("month"), "country")
        .agg(
            *(
                F.sum(column).alias(column)
                for column in ("languages_in_total", "not_endangered", "extinct")
            )
        )
    )
    return with_preservation_coefficient(monthly_counts)


def status_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each language's endangerment status history as an SCD Type 2 table."""
    periods = status_periods(
        *read_tables(spark, data_dir, "languages", "language_revisions")
    )
    warehouse = Warehouse(spark, output_dir)
    warehouse.publish({STATUS_HISTORY_TABLE: periods})
    return warehouse.read(STATUS_HISTORY_TABLE)


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between endangerment statuses."""
    return count_transitions(
        *read_tables(spark, data_dir, "languages", "language_revisions")
    )


def preservation_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's monthly share of non-endangered languages for 2024 and 2025."""
    return monthly_preservation(
        *read_tables(spark, data_dir, "languages", "language_revisions")
    )
