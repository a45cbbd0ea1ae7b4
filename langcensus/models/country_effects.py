"""Estimate each country's effect on its share of non-endangered languages.

A high share does not necessarily reflect good policy, because language size and regional history
are confounders. Each country's observed share is therefore compared with the share expected for its languages.
"""

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    isnull,
    log1p,
    pmod,
    sqrt,
    struct,
    trim,
    when,
)

from langcensus.functions.columns import record
from langcensus.functions.entries import distinct_countries, is_endangered
from langcensus.functions.geo import grid_cell, has_valid_coordinates
from langcensus.models.features import (
    fit_logistic,
    primary_country,
    size_features,
    build_feature_columns,
    with_probability,
    with_speakers,
)
from langcensus.operators.lineage import checkpoint_and_measure
from langcensus.plans.codes import broadcast_known_codes
from langcensus.plans.speakers import get_valid_totals
from langcensus.sources.tables import read_tables

# Prior standard deviation of the country effects, in log-odds of not being endangered.
PRIOR_STD = 1.0


def with_neighbour_counts(entries: DataFrame) -> DataFrame:
    """Add the count of other entries in the surrounding 3x3 one-degree cells; null without valid coordinates.

    The counts have one row per grid cell, at most 65,520, so they are broadcast.
    """
    cell = when(has_valid_coordinates(), struct(grid_cell()))
    neighbour_cells = [
        record(
            cell_lat=col("cell.cell_lat") + dlat,
            cell_lon=pmod(col("cell.cell_lon") + 180 + dlon, 360) - 180,
        )
        for dlat, dlon in product((-1, 0, 1), repeat=2)
    ]
    counts = (
        entries.where(has_valid_coordinates())
        .groupBy(cell.alias("cell"))
        .count()
        .select(explode(array(neighbour_cells)).alias("cell"), "count")
        .groupBy("cell")
        .agg((F.sum("count") - 1).alias("neighbours"))
    )
    return (
        entries.withColumn("cell", cell)
        .join(broadcast(counts), "cell", "left")
        .drop("cell")
    )


def estimate_effects(catalogue: DataFrame, records: DataFrame) -> DataFrame:
    """Return each country's observed and expected non-endangered share, among entries with a status.

    ``expected_share`` comes from a logistic regression on size, macroarea and isolation. Country is
    included during training so that those features do not absorb its effect, and omitted during
    scoring. ``own_effect`` is observed minus expected, shrunk toward 0 for countries with little
    data. An effect within twice the ``standard_error`` of 0 may be due to chance.
    """
    entries = with_speakers(
        with_neighbour_counts(catalogue),
        get_valid_totals(records, broadcast_known_codes(catalogue)),
    )
    assessed = checkpoint_and_measure(
        entries.where("status IS NOT NULL").select(
            "countries",
            "macroareas",
            "speaker_count",
            "neighbours",
            (~is_endangered()).cast("double").alias("label"),
        )
    )
    numeric = {
        **size_features(),
        "crowding": F.round(log1p("neighbours"), 1),
        "no_place": isnull("neighbours"),
    }
    categorical = {"macroarea": trim("macroareas")}
    train_df = assessed.rows.select(
        "label",
        *build_feature_columns(numeric, {**categorical, "country": primary_country()})
    )
    model = (
        fit_logistic(train_df, assessed.row_count, PRIOR_STD)
        if assessed.row_count
        else None
    )

    baseline_df = assessed.rows.select(
        "countries", "label", *build_feature_columns(numeric, categorical)
    )
    probability = col("probability")
    weight = col("count")
    country_stats = (
        with_probability(baseline_df.groupBy(baseline_df.columns).count(), model)
        .withColumn("country", explode(distinct_countries()))
        .groupBy("country")
        .agg(
            F.sum(weight).alias("assessed_languages"),
            (F.sum(weight * col("label")) / F.sum(weight)).alias("preservation_share"),
            (F.sum(weight * probability) / F.sum(weight)).alias("expected_share"),
            F.sum(weight * probability * (1 - probability)).alias("evidence"),
        )
    )
    fisher_information = col("evidence")
    precision = fisher_information + 1 / PRIOR_STD**2
    return country_stats.withColumns(
        {
            "own_effect": (col("preservation_share") - col("expected_share"))
            * fisher_information
            / precision,
            "standard_error": fisher_information
            / col("assessed_languages")
            / sqrt(precision),
        }
    ).drop("evidence")


def country_preservation_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each country's effect on preservation, controlling for language size, region and isolation."""
    return estimate_effects(*read_tables(spark, data_dir, "languages", "people_groups"))
