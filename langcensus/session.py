"""SparkSession setup with recommended settings, plus the two library-specific config options."""

import os
import sys
from collections.abc import Mapping

from pyspark import cloudpickle
from pyspark.sql import SparkSession

BROADCAST_BYTES_KEY = "spark.langcensus.broadcastBytes"
TASK_ROWS_KEY = "spark.langcensus.taskRows"

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Tables are small in local mode: use smaller partitions to keep all cores busy, and smaller memory pages.
LOCAL_SETTINGS = {
    "spark.sql.shuffle.partitions": str(os.cpu_count()),
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.files.openCostInBytes": "1m",
    "spark.buffer.pageSize": "2m",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings, which affect performance but not results.

    If ``master`` is omitted, use the one set by ``spark-submit``, falling back to local mode.
    """
    builder = SparkSession.builder.appName("langcensus").config(
        map=RECOMMENDED_SETTINGS
    )
    if master:
        builder = builder.master(master).config(
            map=LOCAL_SETTINGS if is_local(master) else {}
        )
    return builder.config(map=settings or {}).getOrCreate()


def pickle_module_by_value(module_name: str) -> None:
    """Serialise a module's code with the tasks that use it, so executors do not need to import it.

    This module is registered too, because a module pickled as a whole includes its import of this function.
    """
    for name in (module_name, __name__):
        cloudpickle.register_pickle_by_value(sys.modules[name])


def is_local(master: str) -> bool:
    """Return whether ``master`` selects local mode, where all tasks run in the driver process."""
    return master.partition("[")[0] == "local"


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, of a table that may be broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_KEY, str(32 * 1024 * 1024)))


def get_max_task_rows(spark: SparkSession) -> int:
    """Return the row count above which a key is treated as skewed and split across tasks."""
    return int(spark.conf.get(TASK_ROWS_KEY, "500000"))


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
