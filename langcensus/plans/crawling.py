"""Crawl paginated people-group listings whose page counts are not known in advance."""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, format_string, sha2, struct, to_json, when

from langcensus.session import pickle_module_by_value
from langcensus.sources.pages import PAGE_SIZE
from langcensus.sources.service import (
    ATTEMPT_SCHEMA,
    HTTP_OK,
    RequestJournal,
    PageRequest,
    RetryPolicy,
    build_attempt_batch,
    load_json,
)
from langcensus.sources.warehouse import Warehouse

pickle_module_by_value(__name__)

FETCHED_PAGES_TABLE = "group_pages"
FAILED_CRAWLS_TABLE = "audits/failed_crawls"
PAGE_POLICY = RetryPolicy(pause=0.3)

PageService = Callable[[PageRequest], tuple[int | None, str | None]]


def crawl_listings(
    listings: DataFrame,
    service: PageService,
    warehouse: Warehouse,
    page_size: int = PAGE_SIZE,
    policy: RetryPolicy = PAGE_POLICY,
    connections: int = 4,
    edition: str = "first",
) -> DataFrame:
    """Paginate each ``listing`` under its ``crawl_id`` and return each page's final response and ``outcome``.

    A crawl continues after a ``full`` page and stops at a partial page (``last``) or when retries are exhausted
    (``failed``). Responses are written to ``group_pages`` for the speaker build, and failed crawls to
    ``audits/failed_crawls``. Up to ``connections`` crawls run concurrently. Rerunning the same ``edition``
    requests only pages with no stored response; use a new edition to refetch everything.
    """
    digest = sha2(to_json(struct("crawl_id", "listing")), 256)
    crawls = listings.select("crawl_id", "listing", digest.alias("digest"))
    fetch_partition = partial(
        _fetch_pages,
        service,
        page_size,
        policy,
        f"{warehouse.root}/crawls/journal/{edition}",
    )
    responses = crawls.repartition(connections, "crawl_id").mapInArrow(
        fetch_partition,
        f"crawl_id bigint, page bigint, records bigint, {ATTEMPT_SCHEMA}",
    )
    staged_pages = warehouse.stage(
        FETCHED_PAGES_TABLE,
        responses.selectExpr(
            "crawl_id",
            "int(page) AS page",
            "attempt AS attempts",
            "http_status",
            "body",
            "if(answered, int(records), NULL) AS records",
            f"CASE WHEN NOT answered THEN 'failed' WHEN records < {page_size} THEN 'last' ELSE 'full' END AS outcome",
            "timestamp_seconds(fetched_at) AS fetched_at",
        ),
    )
    pages = warehouse.read_staged(staged_pages)
    status = col("http_status")
    reason = when(status.isNull(), "no reply").when(status == HTTP_OK, "bad body")
    reason = reason.otherwise(format_string("status %d", status)).alias("reason")
    staged_failures = warehouse.stage(
        FAILED_CRAWLS_TABLE,
        pages.where("outcome = 'failed'").select("crawl_id", "page", reason),
    )
    warehouse.commit(replace=[staged_pages, staged_failures])
    return pages.drop("fetched_at")


def _fetch_pages(
    service: PageService,
    page_size: int,
    policy: RetryPolicy,
    folder: str,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    journal = RequestJournal(folder, policy, _is_page, keep_failures=True)
    for crawl in (crawl for batch in batches for crawl in batch.to_pylist()):
        for page in count(1):
            make_request = partial(PageRequest, crawl["listing"], page, size=page_size)
            last_attempt = journal.ask(
                f"{crawl['digest']}-{page}", service, make_request
            )[-1]
            record_count = (
                len(load_json(last_attempt.body)) if last_attempt.answered else 0
            )
            yield build_attempt_batch(
                [last_attempt],
                crawl_id=crawl["crawl_id"],
                page=page,
                records=record_count,
            )
            if record_count < page_size:
                break


def _is_page(document: object) -> bool:
    return isinstance(document, list) and all(
        isinstance(record, dict) for record in document
    )
