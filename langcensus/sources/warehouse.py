"""Warehouse tables with atomic, manifest-based commits.

Overwriting a directory in place deletes the old rows before the new ones are written. Instead, Spark
writes each load to its own directory, and a small versioned manifest then lists the active
directories::

    <root>/catalogue/load-<id>/part-*.parquet
    <root>/_manifests/0000000007.json

A single manifest can update several tables and record a job's progress in the same commit, which makes
cascades atomic and jobs restartable. A warehouse supports only one writer process at a time.

Exports and reports are consumed by readers that are not manifest-aware, so they have fixed paths::

    <root>/exports/catalogue/part-*.csv
    <root>/reports/language_count/part-*.parquet

They are staged under ``<root>/editions`` and renamed into place. The previous version is archived there.
"""

import copy
import json
import threading
import time
import uuid
from collections.abc import Callable, Iterable, Mapping
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from langcensus.operators.concurrency import run_concurrently
from langcensus.operators.lineage import new_scratch_dir
from langcensus.schemas import Table
from langcensus.sources.csv_files import read_csv, write_csv
from langcensus.sources.files import Folder
from langcensus.sources.tables import create_local_dataframe

EXPORTS_PREFIX = "exports/"

_FIXED_PATH_PREFIXES = (EXPORTS_PREFIX, "reports/")

# These tables retain only a few rows of a large input, so they are rebalanced on write to avoid many small files.
_SPARSE_TABLE_PREFIXES = ("quarantine/", "refused/", "audits/")
_VIEW_SOURCE_CONF_PREFIX = "spark.langcensus.view."


class StagedLoad(NamedTuple):
    """A load that has been written but not yet committed."""

    table: str
    folder: str
    schema: str
    row_count: int


class Warehouse:
    """Manages the tables under ``root``. Tables named ``exports/...`` are stored as CSV, all others as Parquet."""

    # Shared by all instances to serialise commits across the jobs and streams of one process.
    _lock = threading.RLock()

    def __init__(self, spark: SparkSession, root: str | None = None):
        """Open the warehouse at ``root``, or create one in the cluster's shared scratch directory."""
        self.spark = spark
        self._folder = Folder(spark, root or new_scratch_dir(spark, "warehouse"))
        self.root = self._folder.root
        self._version = 0
        self._manifest: dict[str, Any] = {"tables": {}, "notes": {}}
        self._own_folders: set[str] = set()
        self._replaced_at: dict[str, float] = {}

    def exists(self, name: str) -> bool:
        return name in self._current()["tables"]

    def locations(self, name: str) -> list[str]:
        """Return the paths of a table's active loads."""
        return [
            f"{self.root}/{folder}"
            for folder in self._current()["tables"][name]["folders"]
        ]

    def row_count(self, name: str) -> int:
        """Return a table's row count as recorded in the manifest, or 0 if the table does not exist."""
        return sum(self._current()["tables"].get(name, {}).get("folders", {}).values())

    def table_names(self) -> list[str]:
        return sorted(self._current()["tables"])

    def read(self, name: str) -> DataFrame:
        """Return a snapshot of a table. Later loads do not affect it, except that fixed-path loads invalidate it."""
        entry = self._current()["tables"][name]
        return self._scan(name, entry["folders"], entry["schema"])

    def note(self, key: str, default: Any = None) -> Any:
        """Return the commit metadata that a job stored under ``key``."""
        return self._current()["notes"].get(key, default)

    def create(self, table: Table) -> None:
        """Create an empty table with the declared schema if it does not exist."""
        if not self.exists(table.name):
            entry = {
                "schema": table.schema,
                "folders": {},
                "refers_to": table.refers_to,
            }
            self._change(
                lambda manifest: manifest["tables"].setdefault(table.name, entry)
            )

    def drop(self, name: str) -> None:
        """Drop a table if it exists and truncate its dependent tables. Data files are not deleted."""

        def drop_table(manifest: dict) -> None:
            del manifest["tables"][name]
            _truncate_dependent_tables(manifest["tables"], name)

        if self.exists(name):
            self._change(drop_table)

    def stage(self, name: str, df: DataFrame) -> StagedLoad:
        """Write ``df`` to a new load directory, which is not visible to readers until committed."""
        folder = _new_load_path(name)
        observation = Observation()
        if name.startswith(_SPARSE_TABLE_PREFIXES):
            df = df.hint("rebalance")
        observed_df = df.observe(observation, count("*").alias("rows"))
        if name.startswith(EXPORTS_PREFIX):
            write_csv(observed_df, f"{self.root}/{folder}")
        else:
            observed_df.write.parquet(f"{self.root}/{folder}")
        self._own_folders.add(folder)
        schema = ", ".join(f"{column} {dtype}" for column, dtype in df.dtypes)
        return StagedLoad(name, folder, schema, observation.get["rows"])

    def stage_all(self, tables: Mapping[str, DataFrame]) -> list[StagedLoad]:
        return run_concurrently(
            self.spark, *(partial(self.stage, name, df) for name, df in tables.items())
        )

    def read_staged(self, staged: StagedLoad) -> DataFrame:
        return self._scan(staged.table, [staged.folder], staged.schema)

    def commit(
        self,
        replace: Iterable[StagedLoad] = (),
        append: Iterable[StagedLoad] = (),
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Atomically commit staged loads and ``notes``. Replacing a table truncates its dependent tables."""
        replace, append = list(map(self._put_in_place, replace)), list(append)

        def apply_commit(manifest: dict) -> None:
            tables = manifest["tables"]
            for staged in replace + append:
                tables.setdefault(staged.table, {"folders": {}, "refers_to": None})[
                    "schema"
                ] = staged.schema
            for staged in replace:
                tables[staged.table]["folders"] = {}
                _truncate_dependent_tables(tables, staged.table)
            for staged in replace + append:
                tables[staged.table]["folders"][staged.folder] = staged.row_count
            manifest["notes"].update(notes or {})

        self._change(apply_commit)

    def publish(
        self, tables: Mapping[str, DataFrame], notes: Mapping[str, Any] | None = None
    ) -> None:
        """Overwrite several tables in a single commit."""
        self.commit(replace=self.stage_all(tables), notes=notes)

    def merge_small_loads(
        self,
        name: str,
        max_loads: int = 16,
        arrange: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Compact the smaller half of a table's loads once it exceeds ``max_loads``. ``arrange`` sets the data layout."""
        entry = self._current()["tables"][name]
        if len(entry["folders"]) <= max_loads:
            return
        small_loads = sorted(entry["folders"], key=entry["folders"].get, reverse=True)[
            max_loads // 2 :
        ]
        df = self._scan(name, small_loads, entry["schema"])
        compacted = self.stage(name, arrange(df) if arrange else df.hint("rebalance"))

        def apply_compaction(manifest: dict) -> None:
            folders = manifest["tables"][name]["folders"]
            folders[compacted.folder] = sum(map(folders.pop, small_loads))

        self._change(apply_compaction)

    def expose(self, name: str) -> None:
        """Register a table as a temporary view in this session, refreshed after every subsequent load."""
        self.read(name).createOrReplaceTempView(name)
        self.spark.conf.set(_VIEW_SOURCE_CONF_PREFIX + name, self.root)

    def tidy(self, grace_seconds: float = 3600) -> None:
        """Delete loads that this instance wrote and later replaced, after a grace period for active readers.

        Streams call this to vacuum their own superseded loads. Loads from other runs are never deleted.
        """
        with self._lock:
            for folder, replaced_at in list(self._replaced_at.items()):
                if time.monotonic() - replaced_at >= grace_seconds:
                    self._folder.remove(folder)
                    self._own_folders.remove(folder)
                    del self._replaced_at[folder]

    def superseded(self) -> list[str]:
        """Return the paths of unreferenced loads. They are safe to delete while no job reads or writes the warehouse."""
        manifest = self._current()
        loads = {
            load
            for name in manifest["tables"]
            for load in self._folder.matching(_load_base_path(name), "load-")
        }
        return [
            f"{self.root}/{folder}"
            for folder in sorted(loads - _referenced_folders(manifest))
        ]

    def _put_in_place(self, staged: StagedLoad) -> StagedLoad:
        if not staged.table.startswith(_FIXED_PATH_PREFIXES):
            return staged
        if self._folder.exists(staged.table):
            self._folder.move(staged.table, _new_load_path(staged.table))
        self._folder.move(staged.folder, staged.table)
        return staged._replace(folder=staged.table)

    def _scan(self, name: str, folders: Iterable[str], schema: str) -> DataFrame:
        paths = [f"{self.root}/{folder}" for folder in folders]
        if not paths:
            return create_local_dataframe(self.spark, [], schema)
        if name.startswith(EXPORTS_PREFIX):
            return read_csv(self.spark, paths, schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def _current(self) -> dict[str, Any]:
        """Return the latest manifest. Versions are contiguous, so exponential search avoids a directory listing."""
        with self._lock:
            latest_version, stride = self._version, 1
            while stride:
                if self._folder.exists(_manifest_name(latest_version + stride)):
                    latest_version, stride = latest_version + stride, stride * 2
                else:
                    stride //= 2
            if latest_version != self._version:
                self._version, self._manifest = latest_version, json.loads(
                    self._folder.read(_manifest_name(latest_version))
                )
            return self._manifest

    def _change(self, update_manifest: Callable[[dict], Any]) -> None:
        with self._lock:
            before = self._current()
            after = copy.deepcopy(before)
            update_manifest(after)
            self._folder.create(
                _manifest_name(self._version + 1), json.dumps(after, indent=1)
            )
            self._version, self._manifest = self._version + 1, after
            replaced_folders = (
                _referenced_folders(before) - _referenced_folders(after)
            ) & self._own_folders
            self._replaced_at.update(dict.fromkeys(replaced_folders, time.monotonic()))
            for name, entry in after["tables"].items():
                if (
                    entry != before["tables"].get(name)
                    and self.spark.conf.get(_VIEW_SOURCE_CONF_PREFIX + name, "")
                    == self.root
                ):
                    self.expose(name)


def _load_base_path(table: str) -> str:
    return f"editions/{table}" if table.startswith(_FIXED_PATH_PREFIXES) else table


def _new_load_path(table: str) -> str:
    return f"{_load_base_path(table)}/load-{uuid.uuid4().hex}"


def _manifest_name(version: int) -> str:
    return f"_manifests/{version:010}.json"


def _referenced_folders(manifest: dict) -> set[str]:
    return {
        folder for entry in manifest["tables"].values() for folder in entry["folders"]
    }


def _truncate_dependent_tables(tables: dict[str, dict], parent: str) -> None:
    for name, entry in tables.items():
        if entry["refers_to"] == parent:
            entry["folders"] = {}
            _truncate_dependent_tables(tables, name)
