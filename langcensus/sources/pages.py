"""Parse and audit stored pages from the people-group service.

A crawl fetches pages 1, 2, ... and stops at the first with fewer than 100 records. It is complete
only if every page up to that point was fetched and parsed successfully; a partial crawl would
understate speaker totals.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    bool_or,
    coalesce,
    col,
    count_if,
    exists,
    inline,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    when,
)

from langcensus.functions.columns import let, record, expand_struct
from langcensus.functions.json_text import parse_json, quote_float_literals
from langcensus.operators.joins import lookup_join
from langcensus.operators.lineage import (
    Measured,
    checkpoint,
    checkpoint_and_measure,
    new_scratch_dir,
    materialize_as_parquet,
)
from langcensus.sources.service import HTTP_OK
from langcensus.sources.tables import read_table, spread

PAGE_SIZE = 100
COMPLETE = "complete"
MISSING_PAGE = "missing_page"

# Map API field names to output column names.
RECORD_FIELDS = {
    "ROL3": "rol3",
    "PrimaryLanguageName": "primary_language_name",
    "PopulationPGAC": "population_pgac",
}


def summarise_pages(pages_df: DataFrame) -> DataFrame:
    """Replace each page's body with its record count (``records``) and crawl ``outcome``.

    The outcome is null for a full page, meaning the crawl continues. Record fields are not parsed.
    """
    return _parse_pages(pages_df, parse_json("body", "array<struct<>>")).drop("listing")


def find_stops(summaries_df: DataFrame) -> DataFrame:
    """Return the ``stop_page`` and ``outcome`` of each crawl.

    Each page emits placeholder rows for the pages it implies: page 1 and, if it is full, the next
    page. A placeholder with no matching page marks a missing page. This finds the first gap with
    two aggregations, whereas sorting would shuffle all pages of a long crawl into one partition.
    """
    page = col("page").cast("bigint")
    null_outcome = lit(None).cast("string")
    page_markers = array(
        record(page=page, present=lit(True), outcome="outcome"),
        record(
            page=when(isnull("outcome"), page + 1).otherwise(1),
            present=lit(False),
            outcome=null_outcome,
        ),
        record(page=lit(1), present=lit(False), outcome=null_outcome),
    )
    page_outcome = when(bool_or("present"), F.max("outcome")).otherwise(MISSING_PAGE)
    return (
        summaries_df.select("crawl_id", inline(page_markers))
        .where("page >= 1")
        .groupBy("crawl_id", "page")
        .agg(page_outcome.alias("outcome"))
        .where("outcome IS NOT NULL")
        .groupBy("crawl_id")
        .agg(
            min_by("outcome", "page").alias("outcome"),
            F.min("page").cast("int").alias("stop_page"),
        )
    )


def audit_crawls(summaries_df: DataFrame, stops: DataFrame | Measured) -> DataFrame:
    """Return each crawl's outcome, record count, number of pages past the stop page, and finish time.

    ``summaries_df`` must be deduplicated to one row per page.
    """
    page = col("page")
    stop_page = col("stop_page")
    in_crawl_range = page.between(1, stop_page)
    joined_df = lookup_join(summaries_df.drop("outcome"), stops, "crawl_id")
    return joined_df.groupBy("crawl_id", "outcome", "stop_page").agg(
        coalesce(F.sum(when(in_crawl_range, col("records"))), lit(0)).alias("records"),
        count_if(page > stop_page).alias("ignored_pages"),
        F.max(when(in_crawl_range, col("fetched_at"))).alias("finished_at"),
    )


def unpack_crawls(pages_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the raw records of complete crawls (with ``page`` and ``pos``) and the stop pages of all crawls.

    Each body is parsed once and its three record fields are materialised. Deduplication and filtering
    to one row per page of a complete crawl use page numbers only, without reading the records.
    """
    schema = (
        "array<struct<"
        + ", ".join(f"{field}: string" for field in RECORD_FIELDS)
        + ">>"
    )
    parsed_df = _parse_pages(
        pages_df, parse_json(quote_float_literals("body"), schema)
    ).drop("fetched_at")
    scratch_dir = new_scratch_dir(pages_df.sparkSession, "pages")
    parsed_df = materialize_as_parquet(
        parsed_df.withColumn("row", monotonically_increasing_id()), scratch_dir
    )
    stops = checkpoint_and_measure(find_stops(parsed_df))
    key_columns = ["crawl_id", "page"]

    non_empty_df = parsed_df.where("records > 0")
    deduplicated_df = lookup_join(
        non_empty_df.groupBy(key_columns).agg(F.min("row").alias("row")),
        stops,
        "crawl_id",
    )
    accepted_df = deduplicated_df.where(
        (col("outcome") == COMPLETE) & col("page").between(1, col("stop_page"))
    )
    listings_df = non_empty_df.join(
        checkpoint_and_measure(accepted_df.select("row")).for_join(), "row", "semi"
    )
    records_df = listings_df.select(
        *key_columns, posexplode("listing").alias("pos", "record")
    )
    fields = (col("record")[field].alias(name) for field, name in RECORD_FIELDS.items())
    return records_df.select(*key_columns, "pos", *fields), stops.rows


def _parse_pages(pages_df: DataFrame, items: Column) -> DataFrame:
    """Return each page with ``items`` as ``listing``, null unless the status is 200 and all items are objects."""
    is_http_ok = col("http_status").eqNullSafe(HTTP_OK)
    listing = when(
        is_http_ok, let(items, lambda parsed: when(~exists(parsed, isnull), parsed))
    )
    parsed_df = spread(pages_df).select("*", expand_struct(record(listing=listing)))
    parsed_df = parsed_df.withColumn("records", array_size("listing"))
    outcome = (
        when(~is_http_ok, "failed_page")
        .when(isnull("records"), "bad_body")
        .when(col("records") < PAGE_SIZE, COMPLETE)
    )
    return parsed_df.select(
        "crawl_id", "page", "fetched_at", "records", outcome.alias("outcome"), "listing"
    )


def scan_json_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the pages of all complete crawls into one raw table of people-group records."""
    records_df, _ = unpack_crawls(read_table(spark, data_dir, "group_pages"))
    return records_df


def crawl_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each crawl reached its last page and, if not, where and why it failed."""
    summaries_df = checkpoint(
        summarise_pages(read_table(spark, data_dir, "group_pages")).distinct()
    )
    return audit_crawls(summaries_df, find_stops(summaries_df)).drop("finished_at")
