"""Incremental catalogue updates that tolerate late, duplicate and out-of-order revisions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    lit,
    max_by,
    percentile_approx,
    pmod,
    struct,
    when,
)

from langcensus.operators.lineage import checkpoint_and_measure
from langcensus.schemas import CATALOGUE, Table
from langcensus.sources.tables import (
    build_pushdown_in_filter,
    read_tables,
    range_partition_and_sort,
)
from langcensus.sources.warehouse import Warehouse

BUCKETS = 4096

_KEY = CATALOGUE.key
_VERSION_COLUMNS = {"revised_at": "timestamp", "revision_id": "bigint"}
_STORED_COLUMNS = {**CATALOGUE.columns, **_VERSION_COLUMNS, "deleted": "boolean"}


def as_versions(catalogue: DataFrame) -> DataFrame:
    """Convert catalogue entries to the revision schema. Their null timestamp sorts before any revision."""
    null_version_cols = {
        name: lit(None).cast(data_type) for name, data_type in _VERSION_COLUMNS.items()
    }
    return catalogue.withColumns({**null_version_cols, "deleted": lit(False)}).select(
        *_STORED_COLUMNS
    )


def version_order_key(prefix: str = "") -> Column:
    """Build the sort key that orders an entry's versions by ``revised_at``, then by ``revision_id``."""
    return struct(*(prefix + name for name in _VERSION_COLUMNS))


def get_latest_versions(versions: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the latest version per entry, optionally also grouped by ``extra_keys``.

    Unlike a window, an aggregation reduces heavily revised entries before the shuffle.
    """
    value_cols = [
        column for column in versions.columns if column not in (_KEY, *extra_keys)
    ]
    latest = versions.groupBy(_KEY, *extra_keys).agg(
        max_by(struct(value_cols), version_order_key()).alias("winner")
    )
    return latest.select(_KEY, *extra_keys, "winner.*")


def signed_versions(changes: DataFrame) -> DataFrame:
    """Unpivot changes into retracted (``sign`` -1) and added (``sign`` 1) versions, excluding tombstones."""
    versions = changes.selectExpr(
        "stack(2, -1, old, 1, new) AS (sign, version)"
    ).select("sign", "version.*")
    return versions.where("NOT deleted")


def clustered(versions: DataFrame) -> DataFrame:
    """Cluster versions for storage by a hash ``bucket`` of the entry key, to speed up point lookups."""
    return range_partition_and_sort(
        versions.select(*_STORED_COLUMNS, _bucket_id()), "bucket", _KEY
    )


def _bucket_id() -> Column:
    return pmod(F.hash(_KEY), lit(BUCKETS)).alias("bucket")


class RevisedCatalogue:
    """A merge-on-read catalogue table that accepts revisions without a full rewrite each time.

    Revisions are appended to ``<name>/edits``, which is compacted into ``<name>/base`` once it has
    more rows than the base. Deletes are kept as tombstones, so a late-arriving older revision
    cannot restore a deleted entry.
    """

    def __init__(self, warehouse: Warehouse, name: str = "revised_catalogue"):
        self.warehouse = warehouse
        self.base = f"{name}/base"
        self.edits = f"{name}/edits"
        warehouse.create(Table(self.edits, {**_STORED_COLUMNS, "bucket": "int"}, _KEY))

    def start_from(self, catalogue: DataFrame) -> None:
        """Initialise the base table from ``catalogue`` if it does not exist yet."""
        if not self.warehouse.exists(self.base):
            self.warehouse.publish({self.base: clustered(as_versions(catalogue))})

    def merge(self, revisions: DataFrame) -> None:
        """Apply a batch of revisions in one commit. Idempotent: replaying a batch changes no entry."""
        latest = clustered(get_latest_versions(revisions.select(*_STORED_COLUMNS)))
        self.warehouse.commit(append=[self.warehouse.stage(self.edits, latest)])
        self.compact_if_due()

    def changes(self, revisions: DataFrame) -> DataFrame:
        """Return the ``old`` version, if any, and the ``new`` version of each entry that a batch would change.

        Only the stored buckets that contain the batch's keys are read.
        """
        keys = checkpoint_and_measure(revisions.select(_KEY).distinct())
        bucket_filter = build_pushdown_in_filter(
            "bucket",
            keys.rows.select(_bucket_id()).agg(collect_set("bucket")).first()[0],
        )
        stored = (
            self.warehouse.read(self.base)
            .union(self.warehouse.read(self.edits))
            .where(bucket_filter)
            .drop("bucket")
        )
        versions = stored.join(keys.for_join(), _KEY, "semi").withColumn(
            "is_stored", lit(True)
        )
        versions = versions.unionByName(revisions.withColumn("is_stored", lit(False)))
        version = struct(*_STORED_COLUMNS)
        version_pairs = versions.groupBy(_KEY).agg(
            max_by(version, when(col("is_stored"), version_order_key())).alias("old"),
            max_by(version, version_order_key()).alias("new"),
        )
        return version_pairs.where(
            version_order_key("new.") > version_order_key("old.")
        )

    def entries(self) -> DataFrame:
        """Return the current entries with their latest ``revision_id``, which is null if never revised."""
        return (
            self._current_versions()
            .where("NOT deleted")
            .drop("revised_at", "deleted", "bucket")
        )

    def compact_if_due(self) -> None:
        warehouse = self.warehouse
        if warehouse.row_count(self.edits) > warehouse.row_count(self.base):
            current = self._current_versions()
            warehouse.publish(
                {self.base: clustered(current), self.edits: current.limit(0)}
            )
        warehouse.merge_small_loads(self.edits, arrange=clustered)

    def _current_versions(self) -> DataFrame:
        """Return the latest version per entry. Unedited entries skip the shuffle if the edited keys can be broadcast."""
        base = self.warehouse.read(self.base)
        edits = self.warehouse.read(self.edits)
        edited_keys = checkpoint_and_measure(edits.select(_KEY).distinct())
        if not edited_keys.fits_broadcast:
            return get_latest_versions(base.union(edits))
        versions_to_merge = base.join(edited_keys.for_join(), _KEY, "semi").union(edits)
        return base.join(edited_keys.for_join(), _KEY, "anti").union(
            get_latest_versions(versions_to_merge)
        )


def split_into_loads(revisions: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split a backlog of revisions into batches of roughly equal size, by ascending ``revision_id``."""
    revision_id = col("revision_id")
    quantiles = [i / num_batches for i in range(1, num_batches)]
    boundaries = (
        revisions.agg(percentile_approx(revision_id, quantiles, 100)).first()[0]
        if quantiles
        else None
    )
    remaining, batches = revisions, []
    for boundary in boundaries or []:
        batches.append(remaining.where(revision_id <= boundary))
        remaining = revisions.where(revision_id > boundary)
    return [*batches, remaining]


def merge_revisions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, loads: int = 2
) -> DataFrame:
    """Merge inserts, updates and deletes into the stored catalogue, committing each batch separately."""
    catalogue, revisions = read_tables(
        spark, data_dir, "languages", "language_revisions"
    )
    table = RevisedCatalogue(Warehouse(spark, output_dir))
    table.start_from(catalogue)
    for batch in split_into_loads(revisions, loads):
        table.merge(batch)
    return table.entries()
