"""Shared streaming helpers for file sources, checkpointing and warehouse upserts.

No stream uses a watermark, because rows must be processed no matter how late they arrive.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, min_by, struct
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from langcensus.schemas import INPUT_SCHEMAS
from langcensus.session import is_local
from langcensus.sources.warehouse import Warehouse

_STATE_STORE_CONF_PREFIX = "spark.sql.streaming.stateStore."

# For unbounded state: store it on disk and upload only each micro-batch's changelog.
ROCKSDB_STATE_STORE_CONF = {
    _STATE_STORE_CONF_PREFIX
    + "providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    _STATE_STORE_CONF_PREFIX + "rocksdb.changelogCheckpointing.enabled": "true",
    _STATE_STORE_CONF_PREFIX + "rocksdb.trackTotalNumberOfRows": "false",
    _STATE_STORE_CONF_PREFIX + "rocksdb.blockCacheSizeMB": "64",
}

# By default, Spark skips files more than a week older than the latest file it has seen.
_MAX_FILE_AGE = "36500d"


def read_feed(
    spark: SparkSession, path: str, table: str, max_files_per_trigger: int = 1000
) -> DataFrame:
    """Stream the Parquet files arriving in ``path``, using the input schema of ``table``."""
    reader = spark.readStream.options(
        maxFilesPerTrigger=max_files_per_trigger, maxFileAge=_MAX_FILE_AGE
    )
    return reader.schema(INPUT_SCHEMAS[table]).parquet(path)


def start(
    writer: DataStreamWriter,
    warehouse: Warehouse,
    name: str,
    interval: str | None,
    default_conf: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start a streaming query, checkpointed in the warehouse so that it resumes after a restart.

    With an ``interval`` such as ``"5 minutes"``, the query keeps running; otherwise it stops after processing
    the available data. ``default_conf`` applies to this query only and does not override session settings.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = writer.trigger(**trigger).option(
        "checkpointLocation", f"{warehouse.root}/_streams/{name}"
    )
    session_conf = warehouse.spark.conf
    sc = warehouse.spark.sparkContext
    default_conf = dict(default_conf or {})
    if is_local(sc.master):
        # Each shuffle partition has its own state store, and small partitions are not coalesced.
        default_conf["spark.sql.shuffle.partitions"] = str(sc.defaultParallelism)
    temporary_conf = {
        key: value
        for key, value in default_conf.items()
        if session_conf.get(key, None) is None
    }
    for key, value in temporary_conf.items():
        session_conf.set(key, value)
    try:
        return writer.start()
    finally:
        for key in temporary_conf:
            session_conf.unset(key)


def foreach_micro_batch(
    df: DataFrame, warehouse: Warehouse, handler: Callable[[DataFrame], None]
) -> DataStreamWriter:
    """Return a writer that calls ``handler`` with the new or updated rows of each micro-batch.

    The last micro-batch may be replayed after a restart, so ``handler`` must be idempotent.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        handler(batch_df)
        warehouse.tidy()

    return df.writeStream.outputMode("update").foreachBatch(process_batch)


def updated(existing_df: DataFrame, changed: DataFrame, *keys: str) -> DataFrame:
    """Return ``existing_df`` with the ``changed`` rows upserted by ``keys``. Key matching is null-safe."""
    combined_df = existing_df.withColumn("age", lit(1)).unionByName(
        changed.withColumn("age", lit(0))
    )
    return (
        combined_df.groupBy(*keys)
        .agg(min_by(struct(existing_df.columns), "age").alias("row"))
        .select("row.*")
    )


def upsert(warehouse: Warehouse, name: str, key: str, changed: DataFrame) -> None:
    """Upsert ``changed`` by rewriting the table. Intended for small tables, such as one row per code or day."""
    warehouse.publish({name: updated(warehouse.read(name), changed, key)})
