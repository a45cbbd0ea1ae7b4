"""Speaker counts per language, aggregated from people group records."""

import logging
from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    isnull,
    lit,
    row_number,
    sort_array,
    when,
)

from langcensus.functions.columns import most_frequent
from langcensus.operators.concurrency import run_concurrently
from langcensus.operators.constraints import broken_rules
from langcensus.operators.exact_sums import (
    sum_digit_groups,
    truncated_total,
    explode_digit_groups,
)
from langcensus.operators.lineage import (
    checkpoint,
    checkpoint_with_metrics,
    checkpoint_and_measure,
)
from langcensus.plans.catalogue import read_catalogue_source
from langcensus.plans.codes import (
    broadcast_known_codes,
    filter_known_records,
    report_coverage,
    materialize_known_codes,
)
from langcensus.schemas import SPEAKERS, SPEAKERS_32_BIT
from langcensus.sources.database import Database, load_database, read_database_table
from langcensus.sources.loading import reload_table
from langcensus.sources.pages import COMPLETE, unpack_crawls
from langcensus.sources.tables import read_table, read_tables
from langcensus.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

EXPORT_PATH = "exports/speakers"
RAW_EXPORT_PATH = "exports/people_groups_raw"
REJECTED_CRAWLS_TABLE = "quarantine/crawls"
OVERFLOWED_TOTALS_TABLE = "quarantine/speaker_totals"
OVERFLOW_REASON = "the total of speakers does not fit 64 bits"
PREVIEW_ROWS = 10


def speaker_totals(records: DataFrame, codes: DataFrame) -> DataFrame:
    """Compute ``speaker_count`` per known code with records: an exact sum, then truncated; null on 64-bit overflow.

    Records are pre-aggregated by raw code, so only the few distinct raw values need to be normalised.
    """
    sums_by_raw_code = sum_digit_groups(
        explode_digit_groups(records, "population_pgac"), "rol3"
    )
    sums_by_code = sum_digit_groups(
        filter_known_records(sums_by_raw_code, codes), "iso639_3"
    )
    return sums_by_code.groupBy("iso639_3").agg(
        truncated_total().alias("speaker_count")
    )


def get_valid_totals(records: DataFrame, codes: DataFrame) -> DataFrame:
    """Checkpoint :func:`speaker_totals` for analysis and warn about codes whose total overflowed to null."""
    overflowed_codes = collect_list(when(isnull("speaker_count"), col("iso639_3")))
    totals, metrics = checkpoint_with_metrics(
        speaker_totals(records, codes),
        codes=array_join(sort_array(overflowed_codes), ", "),
    )
    if metrics["codes"]:
        log.warning("left out because %s: %s", OVERFLOW_REASON, metrics["codes"])
    return totals


def speaker_table(records: DataFrame, codes: DataFrame) -> DataFrame:
    """Compute the same totals as :func:`speaker_totals`, plus each code's most frequent ``language_name``.

    Names are counted with an explicit aggregation because the built-in ``mode`` would hold all of
    a code's names in one task's memory.
    """
    sums_by_raw_code = (
        to_partial_aggregates(records)
        .groupBy("rol3", "name", "power")
        .agg(*_partial_sum_columns())
    )
    return finalize_speaker_totals(merge_partials_by_code(sums_by_raw_code, codes))


def to_partial_aggregates(records: DataFrame) -> DataFrame:
    """Explode each population into digit groups with the record's ``name``. Only the first counts in ``records``."""
    digit_groups = explode_digit_groups(
        records.withColumnRenamed("primary_language_name", "name"), "population_pgac"
    )
    return digit_groups.withColumn("records", col("is_first").cast("int"))


def merge_partials_by_code(partials: DataFrame, codes: DataFrame) -> DataFrame:
    """Sum the partial aggregates of known codes over two grouping sets: (code, ``name``) and (code, ``power``)."""
    grouping_sets = [["iso639_3", "name"], ["iso639_3", "power"]]
    return (
        filter_known_records(partials, codes)
        .groupingSets(grouping_sets, "iso639_3", "name", "power")
        .agg(*_partial_sum_columns())
    )


def finalize_speaker_totals(partials: DataFrame) -> DataFrame:
    """Build the speaker table from the output of :func:`merge_partials_by_code`."""
    name = most_frequent("name", "records")["value"]
    return partials.groupBy("iso639_3").agg(
        name.alias("language_name"), truncated_total().alias("speaker_count")
    )


def _partial_sum_columns() -> list[Column]:
    return [F.sum(column).alias(column) for column in ("records", "digits")]


def find_overflowed_totals(speakers: DataFrame) -> DataFrame:
    """Return the rows whose ``speaker_count`` overflowed to null, with a ``reason`` column."""
    return speakers.where("speaker_count IS NULL").withColumn(
        "reason", lit(OVERFLOW_REASON)
    )


def build_side_outputs(speakers: DataFrame) -> dict[str, DataFrame]:
    """Build the sorted speaker export and the quarantine table of overflowed totals."""
    return {
        EXPORT_PATH: speakers.orderBy("iso639_3"),
        OVERFLOWED_TOTALS_TABLE: find_overflowed_totals(speakers),
    }


def load_speakers(
    pages: DataFrame,
    catalogue: DataFrame,
    warehouse: Warehouse,
    notes: Mapping[str, Any] | None = None,
    allow_empty: bool = True,
) -> DataFrame:
    """Overwrite the speaker table and its export with the totals of all complete crawls.

    Incomplete crawls are rejected in full and listed in quarantine, and the raw records are exported, even if the
    load is rejected. Coverage of the catalogue's codes is logged and stored in the ``speakers.coverage`` note.
    """
    (codes, code_count), (records, crawl_outcomes) = run_concurrently(
        warehouse.spark,
        lambda: materialize_known_codes(catalogue),
        lambda: unpack_crawls(pages),
    )
    speakers = checkpoint_and_measure(speaker_table(records, codes))
    rejected_crawls = crawl_outcomes.where(col("outcome") != COMPLETE).toDF(
        "crawl_id", "reason", "page"
    )
    audit_tables = {REJECTED_CRAWLS_TABLE: rejected_crawls, RAW_EXPORT_PATH: records}
    notes = {
        "speakers.coverage": report_coverage(
            "speakers", speakers.row_count, code_count
        ),
        **(notes or {}),
    }
    reload_table(
        warehouse,
        SPEAKERS,
        speakers.rows,
        codes,
        allow_empty,
        audit_tables,
        notes,
        build_side_outputs(speakers.rows),
    )
    return warehouse.read(SPEAKERS.name)


def aggregate_speakers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each catalogued language's most frequent name and speaker total from flat records.

    A total that overflows 64 bits is null, and its code is listed in ``quarantine/speaker_totals``.
    """
    records, catalogue = read_tables(spark, data_dir, "people_groups", "languages")
    speakers = checkpoint(speaker_table(records, broadcast_known_codes(catalogue)))
    Warehouse(spark, output_dir).publish(
        {OVERFLOWED_TOTALS_TABLE: find_overflowed_totals(speakers)}
    )
    return speakers


def speakers_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten rows of the speaker table, ordered by code."""
    records, catalogue = read_tables(spark, data_dir, "people_groups", "languages")
    preview = (
        speaker_table(records, broadcast_known_codes(catalogue))
        .orderBy("iso639_3")
        .limit(PREVIEW_ROWS)
    )
    return preview.select(
        row_number().over(Window.orderBy("iso639_3")).alias("position"), "*"
    )


def build_speakers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    codes_from: str = "languages",
    allow_empty: bool = True,
) -> DataFrame:
    """Build the speaker table, its export and a raw snapshot from stored people group pages."""
    warehouse = Warehouse(spark, output_dir)
    pages = read_table(spark, data_dir, "group_pages")
    return load_speakers(
        pages,
        read_catalogue_source(warehouse, data_dir, codes_from),
        warehouse,
        allow_empty=allow_empty,
    )


def load_speakers_database(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: Database | None = None,
) -> DataFrame:
    """Load the speaker totals into a database table with a 32-bit count; quarantine larger totals.

    If ``database`` is omitted, a local session uses an embedded in-memory database.
    """
    database = database or Database.in_process(spark)
    records, catalogue = read_tables(spark, data_dir, "people_groups", "languages")
    reason = when(isnull("speaker_count"), OVERFLOW_REASON).otherwise(
        broken_rules(SPEAKERS_32_BIT)
    )
    validated = checkpoint(
        speaker_table(records, broadcast_known_codes(catalogue)).withColumn(
            "reason", reason
        )
    )
    Warehouse(spark, output_dir).publish(
        {OVERFLOWED_TOTALS_TABLE: validated.where("reason IS NOT NULL")}
    )
    load_database(database, (SPEAKERS_32_BIT, validated.where("reason IS NULL")))
    return read_database_table(spark, database, SPEAKERS_32_BIT)
