"""Ingest and parse the tree of metadata files, in which each folder is a family, language or dialect."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    bool_or,
    coalesce,
    col,
    concat,
    count_distinct,
    count_if,
    explode,
    inline,
    isnotnull,
    lag,
    lit,
    max_by,
    min_by,
    posexplode,
    posexplode_outer,
    product,
    size,
    when,
)

from langcensus.functions.columns import record, expand_struct
from langcensus.functions.entries import EXTINCT, has_status, is_endangered
from langcensus.functions.ini import parse_ini_fields, extract_ini_values
from langcensus.functions.paths import folder_name, folder_path, ancestor_folders
from langcensus.functions.text import last_segment, lines_to_list, null_if_empty
from langcensus.operators.joins import lookup_join
from langcensus.operators.lineage import checkpoint
from langcensus.plans.reports import with_endangerment_coefficient
from langcensus.sources.file_tree import read_file_tree
from langcensus.sources.tables import read_table, spread
from langcensus.sources.warehouse import Warehouse

METADATA_FILE = "md.ini"
TREE_FILES_TABLE = "tree_files"
PARSED_FILES_TABLE = "parsed_files"
MALFORMED_FILES_TABLE = "quarantine/malformed_files"

# Maps each catalogue column to its (section, key) in a metadata file.
SOURCE_KEYS = {
    "name": ("core", "name"),
    "level": ("core", "level"),
    "countries": ("core", "countries"),
    "macroareas": ("core", "macroareas"),
    "latitude": ("core", "latitude"),
    "longitude": ("core", "longitude"),
    "iso639_3": ("core", "iso639-3"),
    "status": ("endangerment", "status"),
}
LIST_COLUMNS = ("countries", "macroareas")


def is_metadata_file() -> Column:
    return last_segment("path") == METADATA_FILE


def ingest_files(root: str, warehouse: Warehouse) -> DataFrame:
    """Ingest the metadata files under ``root`` into the ``tree_files`` table and return it.

    Opening many small files dominates the read cost, so they are ingested once rather than read by every job.
    """
    files = read_file_tree(warehouse.spark, root, METADATA_FILE)
    warehouse.publish(
        {
            TREE_FILES_TABLE: files.select(
                "path", folder_name("path").alias("glottocode"), "content"
            )
        }
    )
    return warehouse.read(TREE_FILES_TABLE)


def parse_files(files: DataFrame) -> DataFrame:
    """Parse each metadata file, returning its ``path`` and either its ``fields`` or a parse ``error``."""
    return spread(files.where(is_metadata_file())).select(
        "path", expand_struct(parse_ini_fields("content"))
    )


def parse_entries(files: DataFrame) -> DataFrame:
    """Parse each file's catalogue columns as strings, treating non-metadata files as empty. Supports streaming."""
    content = when(is_metadata_file(), col("content"))
    return spread(files).select(
        "path", expand_struct(extract_ini_values(content, SOURCE_KEYS))
    )


def extract_entries(files: DataFrame) -> DataFrame:
    """Return each file's ``outcome`` and catalogue columns as strings, with a ``reason`` if malformed or unreadable."""
    unreadable = col("unreadable")
    outcome = (
        when(~is_metadata_file(), "other_file")
        .when(isnotnull("error"), "malformed")
        .when(~array_contains("sections", "core"), "no_core")
        .when(array_contains(unreadable, "level"), "unreadable")
        .when(~col("level").eqNullSafe("language"), "not_language")
        .when(
            null_if_empty("iso639_3").isNull()
            & ~array_contains(unreadable, "iso639_3"),
            "no_code",
        )
        .when(size(unreadable) > 0, "unreadable")
        .otherwise("extracted")
    )
    reason = coalesce(
        concat(lit("malformed: "), "error"),
        when(
            col("outcome") == "unreadable",
            concat(lit("unreadable: "), array_join(unreadable, ", ")),
        ),
    )
    return (
        parse_entries(files)
        .withColumn("outcome", outcome)
        .select(
            "path",
            "outcome",
            reason.alias("reason"),
            folder_name("path").alias("glottocode"),
            *SOURCE_KEYS
        )
        .withColumns({column: lines_to_list(column) for column in LIST_COLUMNS})
    )


def catalogue_candidates(files: DataFrame) -> DataFrame:
    """Return the extracted catalogue rows, plus malformed or unreadable files with their ``reason``."""
    entries = extract_entries(files.where(is_metadata_file()))
    return entries.where(
        col("outcome").isin("extracted", "malformed", "unreadable")
    ).drop("outcome")


def explode_fields(parsed: DataFrame) -> DataFrame:
    """Explode parsed files into one row per section and ``field``, with its ``raw_value`` and ``value``."""
    return parsed.select("path", inline("fields"))


def roll_up_families(files: DataFrame) -> DataFrame:
    """Count total, endangered and extinct descendant languages for each family folder.

    Each language is exploded to all its ancestor folders and each family is keyed by its own folder, so
    one aggregation is enough and large families are partially aggregated before the shuffle.
    """
    is_family = col("level") == "family"
    folders = when(is_family, array(folder_path("path"))).otherwise(
        ancestor_folders("path")
    )
    folder_entries = (
        parse_entries(files.where(is_metadata_file()))
        .where(col("level").isin("family", "language"))
        .select(explode(folders).alias("folder"), "level", "name", "status")
    )
    counts = folder_entries.groupBy("folder").agg(
        bool_or(is_family).alias("is_family"),
        F.max(when(is_family, col("name"))).alias("name"),
        count_if(~is_family).alias("total_languages"),
        count_if(~is_family & is_endangered()).alias("endangered_languages"),
        count_if(~is_family & has_status(EXTINCT)).alias("extinct_languages"),
    )
    return with_endangerment_coefficient(counts.where("is_family").drop("is_family"))


def resolve_dialect_languages(files: DataFrame) -> DataFrame:
    """Find each dialect's nearest ancestor language and inherit its code and status where the dialect has none."""
    entries = checkpoint(
        parse_entries(files.where(is_metadata_file()))
        .where(col("level").isin("language", "dialect"))
        .select(
            "path",
            "level",
            null_if_empty("iso639_3").alias("iso639_3"),
            null_if_empty("status").alias("status"),
        )
    )
    languages = entries.where("level = 'language'").select(
        folder_path("path").alias("folder"),
        record(
            glottocode=folder_name("path"), iso639_3="iso639_3", status="status"
        ).alias("language"),
    )
    dialect_ancestors = entries.where("level = 'dialect'").select(
        "path",
        "iso639_3",
        "status",
        posexplode_outer(ancestor_folders("path")).alias("up", "folder"),
    )
    depth = when(isnotnull("language"), col("up") + 1)
    nearest_languages = (
        lookup_join(dialect_ancestors, languages, "folder", "left")
        .groupBy("path", "iso639_3", "status")
        .agg(min_by("language", depth).alias("language"), F.min(depth).alias("depth"))
    )
    return nearest_languages.select(
        "path",
        col("language.glottocode").alias("language_glottocode"),
        "depth",
        coalesce("iso639_3", "language.iso639_3").alias("iso639_3"),
        coalesce("status", "language.status").alias("status"),
    )


def score_distinctiveness(files: DataFrame) -> DataFrame:
    """Compute each language's share of its top-level family and count families where it is the only living member.

    Each family's weight is split equally among its direct child languages and subfamilies. A path contains all
    of a language's ancestors, so no level-by-level traversal is needed.
    """
    entries = parse_entries(files.where(is_metadata_file())).where(
        col("level").isin("family", "language")
    )
    entries = checkpoint(entries.select("path", "level", "status"))
    languages = entries.where("level = 'language'").drop("level")
    families = (
        entries.where("level = 'family'")
        .select(folder_path("path"), "path")
        .toDF("folder", "family")
    )
    language_ancestors = languages.select(
        "*", posexplode(ancestor_folders("path")).alias("up", "folder")
    )
    child = coalesce(
        lag("family").over(Window.partitionBy("path").orderBy("up")), "path"
    )
    is_living = ~has_status(EXTINCT).eqNullSafe(True)
    ancestor_edges = checkpoint(
        lookup_join(language_ancestors, families, "folder").select(
            "path", "up", "family", child.alias("child"), is_living.alias("lives")
        )
    )
    family_sizes = ancestor_edges.groupBy("family").agg(
        count_distinct("child").alias("children"), count_if("lives").alias("living")
    )
    lineage_stats = lookup_join(ancestor_edges, family_sizes, "family").groupBy("path")
    lineage_stats = lineage_stats.agg(
        max_by("family", "up").alias("lineage"),
        product("children").alias("shares"),
        count_if(col("lives") & (col("living") == 1)).alias("last"),
    )
    return languages.join(lineage_stats, "path", "left").selectExpr(
        "path",
        "status",
        "coalesce(lineage, path) AS lineage",
        "1 / coalesce(shares, 1) AS distinctiveness",
        "int(coalesce(last, 0)) AS last_of_families",
    )


def extract_ini_fields(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse all metadata files into rows of section, key and value; quarantine malformed files."""
    warehouse = Warehouse(spark, output_dir)
    parsed = warehouse.stage(
        PARSED_FILES_TABLE, parse_files(read_table(spark, data_dir, "tree_files"))
    )
    malformed = (
        warehouse.read_staged(parsed)
        .where("error IS NOT NULL")
        .select("path", col("error").alias("reason"))
    )
    warehouse.commit(
        replace=[parsed, warehouse.stage(MALFORMED_FILES_TABLE, malformed)]
    )
    return explode_fields(warehouse.read(PARSED_FILES_TABLE))


def tree_file_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why each file in the tree does or does not produce a catalogue row."""
    return extract_entries(read_table(spark, data_dir, "tree_files")).select(
        "path", "outcome"
    )


def family_endangerment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up endangerment counts to every language family and subfamily in the folder tree."""
    return roll_up_families(read_table(spark, data_dir, "tree_files"))


def inherit_dialect_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each dialect (excluded from the catalogue) to its language, inheriting any missing code or status."""
    return resolve_dialect_languages(read_table(spark, data_dir, "tree_files"))


def language_distinctiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each language's share of its top-level family and identify the last living members of families."""
    return score_distinctiveness(read_table(spark, data_dir, "tree_files"))
