"""Forecast language statuses per country with a Markov chain fitted to historical status changes."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    isnull,
    max_by,
    struct,
    when,
)

from langcensus.functions.entries import STATUS_COLUMNS, distinct_countries
from langcensus.operators.lineage import checkpoint
from langcensus.plans.revisions import as_versions, version_order_key
from langcensus.sources.tables import read_tables, create_local_dataframe

STATUSES = list(STATUS_COLUMNS.values())
PERIODS = 10


def count_status_transitions(catalogue: DataFrame, revisions: DataFrame) -> DataFrame:
    """Count ``entries`` by their original status (``before``) and their latest ``status`` and ``countries``."""
    versions = as_versions(catalogue).unionByName(revisions)
    entries = versions.groupBy("glottocode").agg(
        F.max(when(isnull("revision_id"), col("status"))).alias("before"),
        max_by(struct("deleted", "status", "countries"), version_order_key()).alias(
            "after"
        ),
    )
    assessed = entries.select("before", "after.*").where(
        ~col("deleted") & col("status").isin(STATUSES)
    )
    return assessed.groupBy("before", "status", "countries").agg(
        count("*").alias("entries")
    )


def transition_matrix(transitions: DataFrame) -> np.ndarray:
    """Return transition probabilities between ``STATUSES``. A status in which no entry started is absorbing."""
    counts = np.zeros((len(STATUSES), len(STATUSES)))
    pair_counts = (
        transitions.where(col("before").isin(STATUSES))
        .groupBy("before", "status")
        .sum("entries")
    )
    for from_status, to_status, entry_count in pair_counts.collect():
        counts[STATUSES.index(from_status), STATUSES.index(to_status)] = entry_count
    counts += np.diag(counts.sum(axis=1) == 0)
    return counts / counts.sum(axis=1, keepdims=True)


def project_statuses(
    catalogue: DataFrame, revisions: DataFrame, periods: int = PERIODS
) -> DataFrame:
    """Forecast ``expected_languages`` per country, period and status.

    Each period is as long as the revision history, and period 0 is the present.
    """
    transitions = checkpoint(count_status_transitions(catalogue, revisions))
    matrix = transition_matrix(transitions)
    probs = [
        (period, STATUSES[from_idx], STATUSES[to_idx], float(prob))
        for period in range(periods + 1)
        for (from_idx, to_idx), prob in np.ndenumerate(
            np.linalg.matrix_power(matrix, period)
        )
    ]
    probs_df = create_local_dataframe(
        catalogue.sparkSession,
        probs,
        "period int, now string, status string, chance double",
    )
    by_country_status = transitions.withColumn(
        "country", explode(distinct_countries())
    ).groupBy("country", col("status").alias("now"))
    return (
        by_country_status.agg(F.sum("entries").alias("entries"))
        .join(broadcast(probs_df), "now")
        .groupBy("country", "period", "status")
        .agg(F.sum(col("entries") * col("chance")).alias("expected_languages"))
    )


def forecast_endangerment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast language counts by country and status, ten periods ahead."""
    return project_statuses(
        *read_tables(spark, data_dir, "languages", "language_revisions")
    )
