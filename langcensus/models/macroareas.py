"""Impute missing macroareas from coordinates, using the most frequent label among nearby languages."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    isnotnull,
    lit,
    trim,
    when,
)

from langcensus.functions.columns import most_frequent
from langcensus.functions.geo import grid_cell, has_valid_coordinates
from langcensus.functions.text import null_if_empty
from langcensus.models.features import is_held_out_entry
from langcensus.operators.joins import lookup_join
from langcensus.operators.lineage import checkpoint_with_metrics, checkpoint_and_measure
from langcensus.sources.tables import read_table
from langcensus.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

MODEL_NOTE = "models.macroareas"

# Grid cell sizes in degrees, from fine to coarse. A single global cell is the final fallback.
GRID_DEGREES = (2, 6, 18, 45)
MIN_VOTES = 3

_GLOBAL_CELL = "world"


def _grid_cell_keys() -> list[Column]:
    return [
        *(
            concat_ws(":", lit(degrees), *grid_cell(degrees))
            for degrees in GRID_DEGREES
        ),
        lit(_GLOBAL_CELL),
    ]


def fit_grid_classifier(train_df: DataFrame) -> DataFrame:
    """Return the most frequent ``actual`` label as ``winner`` for each grid ``cell`` with enough votes.

    The lookup table has at most one row per cell, regardless of the number of entries.
    """
    votes = (
        train_df.select(explode(array(_grid_cell_keys())).alias("cell"), "actual")
        .groupBy("cell", "actual")
        .count()
    )
    top_label = most_frequent("actual", "count")["value"]
    cells = votes.groupBy("cell").agg(
        top_label.alias("winner"), F.max("count").alias("votes")
    )
    return cells.where(
        (col("votes") >= MIN_VOTES) | (col("cell") == _GLOBAL_CELL)
    ).drop("votes")


def predict_from_grid(points: DataFrame, cell_labels: DataFrame) -> DataFrame:
    """Add ``predicted``, the label of the smallest labelled cell containing each point."""
    lookup = checkpoint_and_measure(cell_labels)
    joined, label_cols = points, []
    for level, cell in enumerate(_grid_cell_keys()):
        label_cols.append(f"winner_{level}")
        joined = lookup_join(
            joined.withColumn("cell", cell),
            lookup.renamed("cell", label_cols[-1]),
            "cell",
            "left",
        )
    return joined.select(*points.columns, coalesce(*label_cols).alias("predicted"))


def fill_macroareas(catalogue: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return ``predicted`` and ``actual`` macroareas for geolocated entries that are held out or have no macroarea.

    The held-out accuracy is logged and stored in the warehouse metadata under ``models.macroareas``.
    """
    trimmed = null_if_empty(trim("macroareas"))
    geolocated = catalogue.where(has_valid_coordinates()).withColumn(
        "actual", when(~trimmed.contains(","), trimmed)
    )
    has_label = isnotnull("actual")
    scoring_df = geolocated.where(
        (has_label & is_held_out_entry()) | null_if_empty("macroareas").isNull()
    )
    predictions = predict_from_grid(
        scoring_df,
        fit_grid_classifier(geolocated.where(has_label & ~is_held_out_entry())),
    )
    predictions, metrics = checkpoint_with_metrics(
        predictions.select("glottocode", "actual", "predicted"),
        held_out=count("actual"),
        accuracy=avg((col("actual") == col("predicted")).cast("double")),
    )
    log.info(
        "macroareas: on %(held_out)d held-out entries the accuracy is %(accuracy)s",
        metrics,
    )
    warehouse.commit(notes={MODEL_NOTE: metrics})
    return predictions


def impute_macroarea(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a macroarea classifier on coordinates and impute missing macroareas."""
    return fill_macroareas(
        read_table(spark, data_dir, "languages"), Warehouse(spark, output_dir)
    )
