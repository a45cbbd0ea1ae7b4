"""Emit each crawl as soon as all of its pages have arrived."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from langcensus.operators.joins import lookup_join
from langcensus.operators.lineage import checkpoint, checkpoint_and_measure
from langcensus.schemas import Table
from langcensus.sources.pages import (
    COMPLETE,
    MISSING_PAGE,
    audit_crawls,
    find_stops,
    summarise_pages,
)
from langcensus.sources.warehouse import Warehouse
from langcensus.streaming.feeds import foreach_micro_batch, start

OPEN_PAGES = "crawls/open_pages"
ENDED_CRAWLS = Table(
    name="crawls/ended",
    columns={
        "crawl_id": "bigint",
        "outcome": "string",
        "pages": "int",
        "records": "bigint",
        "finished_at": "timestamp",
    },
    key="crawl_id",
)


def watch_crawls(
    pages: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Append each crawl to ``crawls/ended`` once, in the micro-batch where it completes or fails.

    Page summaries for open crawls are buffered in a table rather than in per-key state, so even a very
    large crawl is distributed across tasks. The summaries are removed when the crawl ends.
    """
    warehouse.create(ENDED_CRAWLS)
    writer = foreach_micro_batch(
        summarise_pages(pages), warehouse, partial(_advance, warehouse)
    )
    return start(writer, warehouse, "crawls", interval)


def completed_crawls(warehouse: Warehouse) -> DataFrame:
    """Return completed crawls with their page count, record count and last page timestamp."""
    return (
        warehouse.read(ENDED_CRAWLS.name)
        .where(col("outcome") == COMPLETE)
        .drop("outcome")
    )


def _advance(warehouse: Warehouse, arrived: DataFrame) -> None:
    pending_df = (
        warehouse.read(OPEN_PAGES).union(arrived)
        if warehouse.exists(OPEN_PAGES)
        else arrived
    )
    summaries_df = checkpoint(pending_df.distinct())
    stop_pages_df = checkpoint_and_measure(
        find_stops(summaries_df).join(
            warehouse.read(ENDED_CRAWLS.name), "crawl_id", "anti"
        )
    )
    is_open = col("outcome") == MISSING_PAGE
    ended_df = audit_crawls(
        summaries_df, stop_pages_df.where(~is_open)
    ).withColumnRenamed("stop_page", "pages")
    staged_open_pages, staged_ended_crawls = warehouse.stage_all(
        {
            OPEN_PAGES: lookup_join(
                summaries_df, stop_pages_df.where(is_open), "crawl_id", "semi"
            ),
            ENDED_CRAWLS.name: ended_df.select(*ENDED_CRAWLS.columns),
        }
    )
    warehouse.commit(replace=[staged_open_pages], append=[staged_ended_crawls])
    warehouse.merge_small_loads(ENDED_CRAWLS.name)
