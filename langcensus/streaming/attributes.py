"""Incrementally update the attribute table from out-of-order lookup results."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from langcensus.plans.enrichment import build_attribute_table
from langcensus.schemas import ENRICHMENT
from langcensus.sources.warehouse import Warehouse
from langcensus.streaming.feeds import foreach_micro_batch, start, upsert

LIVE_ENRICHMENT = replace(ENRICHMENT, name="live_enrichment", refers_to=None)


def track_attributes(
    bindings: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Upsert the codes changed by each micro-batch into ``live_enrichment``.

    Runs the batch aggregation on a stream. The state holds one row per code and tracks the lookup batch
    and position of each value, so a late-arriving row never overwrites a newer one.
    """
    warehouse.create(LIVE_ENRICHMENT)
    upsert_batch = partial(upsert, warehouse, LIVE_ENRICHMENT.name, LIVE_ENRICHMENT.key)
    writer = foreach_micro_batch(
        build_attribute_table(bindings), warehouse, upsert_batch
    )
    return start(writer, warehouse, LIVE_ENRICHMENT.name, interval)


def live_attributes(warehouse: Warehouse) -> DataFrame:
    """Return the attribute table as of the latest micro-batch."""
    return warehouse.read(LIVE_ENRICHMENT.name)
