"""Read many small files from a folder tree into one DataFrame.

Spark's built-in file sources skip folders whose names start with ``_`` or ``.``, and hold the full
file listing on the driver. Listing and reading on the executors avoids both limitations.
"""

import os
import sys
from collections import deque
from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, isnull, lit

from langcensus.operators.lineage import checkpoint_with_metrics
from langcensus.session import pickle_module_by_value
from langcensus.sources.files import Folder, task_file_system

pickle_module_by_value(__name__)

FOLDERS_PER_TASK = 10_000

_FOLDERS_PER_CORE = 16
_ENTRIES_PER_BATCH = 1_000
_ENTRY_SCHEMA = pa.schema([("path", pa.string()), ("content", pa.binary())])


def read_file_tree(
    spark: SparkSession,
    root: str,
    file_name: str,
    folders_per_task: int = FOLDERS_PER_TASK,
) -> DataFrame:
    """Recursively read non-empty files named ``file_name`` as ``path`` (relative to ``root``) and ``content``.

    Each task scans up to ``folders_per_task`` folders and returns any it has not visited. These are
    repartitioned for the next iteration, so a large subtree is distributed across all tasks.
    Symbolic links to folders are not followed.
    """
    root = Folder(spark, root).root
    parallelism = spark.sparkContext.defaultParallelism
    pending_df = spark.range(1, numPartitions=1).select(lit("").alias("path"))
    pending_count = 1
    file_dfs = []
    while pending_count:
        queue_limit = (
            parallelism * _FOLDERS_PER_CORE
            if pending_count < parallelism
            else sys.maxsize
        )
        scan_partition = partial(
            _scan_folder_batches, root, file_name, folders_per_task, queue_limit
        )
        entries_df, metrics = checkpoint_with_metrics(
            pending_df.mapInArrow(scan_partition, "path string, content binary"),
            waiting=count_if(isnull("content")),
        )
        file_dfs.append(entries_df.where("content IS NOT NULL"))
        pending_count = metrics["waiting"]
        num_partitions = max(
            parallelism, pending_count * _FOLDERS_PER_CORE // FOLDERS_PER_TASK
        )
        pending_df = (
            entries_df.where("content IS NULL")
            .select("path")
            .repartition(num_partitions, "path")
        )
    return reduce(DataFrame.union, file_dfs).withColumn(
        "content", col("content").cast("string")
    )


def _scan_folder_batches(
    root: str,
    file_name: str,
    budget: int,
    enough_to_share: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    folder_queue = deque(
        path for batch in batches for path in batch["path"].to_pylist()
    )
    entries = _walk_folders(root, file_name, folder_queue, budget, enough_to_share)
    while chunk := list(islice(entries, _ENTRIES_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk, _ENTRY_SCHEMA)


def _walk_folders(
    root: str,
    file_name: str,
    folder_queue: deque[str],
    budget: int,
    enough_to_share: int,
) -> Iterator[dict]:
    """Yield matching files breadth-first, then any unvisited folders with null content."""
    filesystem, base_path = task_file_system(root)
    for _ in range(budget):
        if not 0 < len(folder_queue) < enough_to_share:
            break
        folder = folder_queue.popleft()
        for entry in filesystem.get_file_info(fs.FileSelector(f"{base_path}/{folder}")):
            if entry.type == fs.FileType.Directory:
                if not (
                    isinstance(filesystem, fs.LocalFileSystem)
                    and os.path.islink(entry.path)
                ):
                    folder_queue.append(f"{folder}{entry.base_name}/")
            elif entry.base_name == file_name and entry.size:
                with filesystem.open_input_file(entry.path) as file:
                    yield {"path": folder + file_name, "content": file.read()}
    yield from ({"path": folder, "content": None} for folder in folder_queue)
