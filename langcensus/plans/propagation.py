"""Incrementally propagate catalogue revisions to the speaker and attribute tables, without a full reload."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, broadcast, col, lit, when

from langcensus.functions.codes import normalise_entry_code, is_valid_code
from langcensus.operators.lineage import checkpoint
from langcensus.plans.codes import broadcast_known_codes
from langcensus.plans.enrichment import build_attribute_table
from langcensus.plans.revisions import (
    RevisedCatalogue,
    as_versions,
    clustered,
    signed_versions,
    split_into_loads,
)
from langcensus.plans.speakers import speaker_table
from langcensus.sources.tables import read_tables
from langcensus.sources.warehouse import Warehouse

REVISED_CATALOGUE_TABLE = "revised/catalogue"
REVISED_CODES_TABLE = "revised/codes"
REVISED_SPEAKERS_TABLE = "revised/speakers"
REVISED_ATTRIBUTES_TABLE = "revised/enrichment"


class RevisedCensus:
    """A revised catalogue with speaker and attribute tables kept in sync with its current codes.

    Entry counts per code are also stored, so added and removed codes can be derived from a batch's changes
    alone. Tables keyed by code have at most 17,576 rows and are broadcast.
    """

    def __init__(self, warehouse: Warehouse, records: DataFrame, bindings: DataFrame):
        self.warehouse = warehouse
        self._records = records
        self._bindings = bindings
        self.catalogue = RevisedCatalogue(warehouse, REVISED_CATALOGUE_TABLE)

    def start_from(self, entries: DataFrame) -> None:
        """Initialise all tables from ``entries``, unless they are already initialised."""
        if not self.warehouse.exists(REVISED_CODES_TABLE):
            counts = _net_entries_per_code(
                entries.withColumn("sign", lit(1))
            ).withColumn("at_start", lit(True))
            tables = {
                self.catalogue.base: clustered(as_versions(entries)),
                REVISED_CODES_TABLE: counts,
            }
            self.warehouse.publish(
                tables | self._dependent_rows(broadcast_known_codes(entries))
            )

    def merge(self, revisions: DataFrame) -> None:
        """Apply a batch of revisions to all tables in a single commit. This operation is idempotent."""
        warehouse = self.warehouse
        changes = checkpoint(self.catalogue.changes(revisions))
        previous_counts = warehouse.read(REVISED_CODES_TABLE).withColumn(
            "was_known", col("entries") > 0
        )
        counts_and_deltas = previous_counts.unionByName(
            _net_entries_per_code(signed_versions(changes)), allowMissingColumns=True
        ).fillna(False)
        flags = (bool_or(flag).alias(flag) for flag in ("at_start", "was_known"))
        counts = checkpoint(
            counts_and_deltas.groupBy("iso639_3").agg(
                F.sum("entries").alias("entries"), *flags
            )
        )

        current_codes = broadcast(counts.where("entries > 0"))
        added_codes = broadcast(counts.where("entries > 0 AND NOT was_known"))
        tables = {
            name: warehouse.read(name)
            .join(current_codes, "iso639_3", "semi")
            .union(added_rows)
            for name, added_rows in self._dependent_rows(added_codes).items()
        }
        tables |= {
            REVISED_CODES_TABLE: counts.drop("was_known"),
            self.catalogue.edits: clustered(changes.select("new.*")),
        }
        *staged_replacements, staged_edits = warehouse.stage_all(tables)
        warehouse.commit(replace=staged_replacements, append=[staged_edits])
        self.catalogue.compact_if_due()

    def summary(self) -> DataFrame:
        """Return the change type, entry count, speakers and attributes for each initial or current code."""
        change_type = (
            when(col("entries") == 0, "removed")
            .when(col("at_start"), "kept")
            .otherwise("added")
        )
        codes = self.warehouse.read(REVISED_CODES_TABLE).where(
            "at_start OR entries > 0"
        )
        result = codes.select("iso639_3", change_type.alias("change"), "entries")
        for name in (REVISED_SPEAKERS_TABLE, REVISED_ATTRIBUTES_TABLE):
            result = result.join(self.warehouse.read(name), "iso639_3", "left")
        return result

    def _dependent_rows(self, codes: DataFrame) -> dict[str, DataFrame]:
        bindings = self._bindings.join(
            codes.select(col("iso639_3").alias("iso")), "iso", "semi"
        )
        return {
            REVISED_SPEAKERS_TABLE: speaker_table(self._records, codes),
            REVISED_ATTRIBUTES_TABLE: build_attribute_table(bindings),
        }


def _net_entries_per_code(signed_entries: DataFrame) -> DataFrame:
    valid_entries = signed_entries.select(
        normalise_entry_code().alias("iso639_3"), "sign"
    ).where(is_valid_code("iso639_3"))
    return valid_entries.groupBy("iso639_3").agg(F.sum("sign").alias("entries"))


def propagate_revisions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, loads: int = 2
) -> DataFrame:
    """Merge catalogue revisions, inserting or deleting speaker and attribute rows as codes are added or removed."""
    entries, revisions, *sources = read_tables(
        spark,
        data_dir,
        "languages",
        "language_revisions",
        "people_groups",
        "lookup_bindings",
    )
    census = RevisedCensus(Warehouse(spark, output_dir), *sources)
    census.start_from(entries)
    for batch in split_into_loads(revisions, loads):
        census.merge(batch)
    return census.summary()
