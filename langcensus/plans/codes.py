"""The catalogue's language codes, which every other source is matched against."""

import logging
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, isnotnull, lit

from langcensus.functions.codes import (
    normalise_entry_code,
    is_valid_code,
    normalise_record_code,
)
from langcensus.functions.columns import record, expand_struct
from langcensus.operators.lineage import checkpoint_and_measure

log = logging.getLogger(__name__)


def distinct_codes(catalogue: DataFrame) -> DataFrame:
    """Return the catalogue's distinct valid codes (the known codes) as ``iso639_3``."""
    return (
        catalogue.select(normalise_entry_code().alias("iso639_3"))
        .where(is_valid_code("iso639_3"))
        .distinct()
    )


def broadcast_known_codes(catalogue: DataFrame) -> DataFrame:
    """Return the known codes with a broadcast hint, which is safe because there are at most 17,576."""
    return broadcast(distinct_codes(catalogue))


def materialize_known_codes(catalogue: DataFrame) -> tuple[DataFrame, int]:
    """Like :func:`broadcast_known_codes`, but checkpoint the codes for reuse and also return their count."""
    codes = checkpoint_and_measure(distinct_codes(catalogue))
    return broadcast(codes.rows), codes.row_count


def with_record_code(records: DataFrame) -> DataFrame:
    """Add the normalised code to people-group records as ``iso639_3``."""
    return records.select("*", expand_struct(record(iso639_3=normalise_record_code())))


def filter_known_records(records: DataFrame, codes: DataFrame) -> DataFrame:
    """Add the normalised ``iso639_3`` code and keep only the records whose code is in ``codes``."""
    return with_record_code(records).join(codes, "iso639_3", "semi")


def with_known_flag(records: DataFrame, codes: DataFrame) -> DataFrame:
    """Add the normalised ``iso639_3`` code to people-group records, and flag those in ``codes`` as ``known``."""
    joined = with_record_code(records).join(
        codes.withColumn("known", lit(True)), "iso639_3", "left"
    )
    return joined.withColumn("known", isnotnull("known"))


def report_coverage(name: str, matched_codes: int, catalogue_codes: int) -> dict:
    """Log and return the count and percentage of catalogue codes with matching data."""
    percent = (
        float(round(Fraction(100 * matched_codes, catalogue_codes), 1))
        if catalogue_codes
        else None
    )
    log.info(
        "%s cover %d of %d catalogue codes (%s%%)",
        name,
        matched_codes,
        catalogue_codes,
        percent,
    )
    return {
        "matched_codes": matched_codes,
        "catalogue_codes": catalogue_codes,
        "coverage_percent": percent,
    }
