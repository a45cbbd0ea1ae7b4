"""Extract catalogue rows from a stream of metadata files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull
from pyspark.sql.streaming import StreamingQuery

from langcensus.plans.tree import SOURCE_KEYS, catalogue_candidates
from langcensus.sources.warehouse import Warehouse
from langcensus.streaming.feeds import start

ARRIVED_FILES = "arrived_files"

_ROW_COLUMNS = [
    "path",
    "glottocode",
    *(column for column in SOURCE_KEYS if column != "level"),
]


def extract_arriving_files(
    files: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Append each file's catalogue row, or its quarantine reason, to ``arrived_files``.

    Extracted and quarantined rows are two partitions of the same file sink, so each file is parsed once
    and Spark commits both exactly once.
    """
    candidates_df = catalogue_candidates(files).select(
        *_ROW_COLUMNS, "reason", isnotnull("reason").alias("quarantined")
    )
    writer = candidates_df.writeStream.format("parquet").partitionBy("quarantined")
    return start(
        writer.option("path", f"{warehouse.root}/{ARRIVED_FILES}"),
        warehouse,
        ARRIVED_FILES,
        interval,
    )


def read_extracted_rows(warehouse: Warehouse) -> DataFrame:
    """Return the rows extracted so far, with unvalidated string columns."""
    return _read_arrived_files(warehouse).where("NOT quarantined").select(_ROW_COLUMNS)


def read_quarantined_files(warehouse: Warehouse) -> DataFrame:
    """Return the ``path`` and ``reason`` of each malformed or unreadable file seen so far."""
    return _read_arrived_files(warehouse).where("quarantined").select("path", "reason")


def _read_arrived_files(warehouse: Warehouse) -> DataFrame:
    schema = (
        "".join(f"{column} string, " for column in [*_ROW_COLUMNS, "reason"])
        + "quarantined boolean"
    )
    return warehouse.spark.read.schema(schema).parquet(
        f"{warehouse.root}/{ARRIVED_FILES}"
    )
