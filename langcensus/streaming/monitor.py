"""Incrementally update per-country preservation metrics from catalogue revisions."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, trim, when
from pyspark.sql.streaming import StreamingQuery

from langcensus.functions.entries import STATUS_COLUMNS, split_countries, has_status
from langcensus.operators.lineage import checkpoint
from langcensus.plans.reports import (
    summarise_country_statuses,
    with_preservation_coefficient,
)
from langcensus.plans.revisions import (
    RevisedCatalogue,
    as_versions,
    clustered,
    signed_versions,
)
from langcensus.sources.warehouse import Warehouse
from langcensus.streaming.feeds import foreach_micro_batch, start

LIVE_MONITOR = "live_monitor"
LIVE_CATALOGUE = "live_catalogue"

_COUNT_COLUMNS = [*STATUS_COLUMNS, "languages_in_total"]


def track_preservation(
    revisions: DataFrame,
    catalogue: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``live_monitor`` as the preservation monitor of the catalogue with all revisions applied.

    Each micro-batch subtracts the old version of every changed entry and adds the new one, avoiding a
    full recount of the catalogue. Entries and metrics are committed atomically, so replaying a
    micro-batch is idempotent.
    """
    entries = RevisedCatalogue(warehouse, LIVE_CATALOGUE)
    if not warehouse.exists(LIVE_MONITOR):
        warehouse.publish(
            {
                entries.base: clustered(as_versions(catalogue)),
                LIVE_MONITOR: summarise_country_statuses(catalogue),
            }
        )
    return start(
        foreach_micro_batch(revisions, warehouse, partial(_apply_revisions, entries)),
        warehouse,
        LIVE_MONITOR,
        interval,
    )


def live_monitor(warehouse: Warehouse) -> DataFrame:
    """Return the per-country metrics as of the latest micro-batch."""
    return warehouse.read(LIVE_MONITOR)


def _apply_revisions(entries: RevisedCatalogue, revisions: DataFrame) -> None:
    warehouse = entries.warehouse
    changes_df = checkpoint(entries.changes(revisions))
    counts_df = (
        warehouse.read(LIVE_MONITOR)
        .select("country", *_COUNT_COLUMNS)
        .union(_compute_count_deltas(changes_df))
        .groupBy("country")
        .agg(*(F.sum(column).alias(column) for column in _COUNT_COLUMNS))
        .where("languages_in_total > 0")
    )
    staged_monitor, staged_edits = warehouse.stage_all(
        {
            LIVE_MONITOR: with_preservation_coefficient(counts_df),
            entries.edits: clustered(changes_df.select("new.*")),
        }
    )
    warehouse.commit(replace=[staged_monitor], append=[staged_edits])
    entries.compact_if_due()


def _compute_count_deltas(changes_df: DataFrame) -> DataFrame:
    """Return count deltas for each listed country: -1 for an old version and +1 for a new one."""
    exploded_df = signed_versions(changes_df).withColumn(
        "item", explode(split_countries())
    )
    status_deltas = (
        when(has_status(status), col("sign")).otherwise(0)
        for status in STATUS_COLUMNS.values()
    )
    return exploded_df.select(trim("item"), *status_deltas, "sign")
