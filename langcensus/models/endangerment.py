"""Predict the probability that a language is endangered from its size and location."""

import uuid

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count_if, floor, struct, trim, when

from langcensus.functions.entries import is_endangered
from langcensus.functions.geo import grid_cell, has_valid_coordinates
from langcensus.models.features import (
    evaluate,
    fit_logistic,
    primary_country,
    is_held_out_entry,
    log_speakers,
    size_features,
    build_feature_columns,
    with_probability,
    with_speakers,
)
from langcensus.operators.concurrency import run_concurrently
from langcensus.operators.lineage import checkpoint_with_metrics
from langcensus.plans.codes import broadcast_known_codes
from langcensus.plans.speakers import get_valid_totals
from langcensus.sources.tables import read_tables
from langcensus.sources.warehouse import Warehouse

MODEL_METADATA_KEY = "models.endangerment"

_PRIOR_STD = 0.7
_REGION_DEGREES = 10


def build_entry_features(catalogue: DataFrame, records: DataFrame) -> DataFrame:
    """Return each entry's ``endangered`` label and features. No feature uses any status, to avoid label leakage."""
    entries = with_speakers(
        catalogue, get_valid_totals(records, broadcast_known_codes(catalogue))
    )
    categorical = {
        "magnitude": floor(log_speakers()),
        "macroarea": trim("macroareas"),
        "country": primary_country(),
        "region": when(has_valid_coordinates(), struct(grid_cell(_REGION_DEGREES))),
    }
    return entries.select(
        "glottocode",
        is_endangered().alias("endangered"),
        *build_feature_columns(size_features(), categorical),
    )


def train_endangerment_model(
    catalogue: DataFrame, records: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Fit and save the model; return the ``probability`` of each held-out or unassessed entry.

    The model path and held-out error are stored in the warehouse metadata under ``models.endangerment``.
    """
    label = col("endangered").cast("double")
    is_train = ~is_held_out_entry() & label.isNotNull()
    entries, train_stats = checkpoint_with_metrics(
        build_entry_features(catalogue, records),
        rows=count_if(is_train),
        share=avg(when(is_train, label)),
    )
    if not train_stats["rows"]:
        return with_probability(entries, None)

    train_df = (
        entries.where(is_train)
        .withColumn("label", label)
        .drop("glottocode", "endangered")
    )
    model = fit_logistic(train_df, train_stats["rows"], _PRIOR_STD)
    model_path = f"{warehouse.root}/models/endangerment-{uuid.uuid4().hex}"
    (scored, metrics), _ = run_concurrently(
        warehouse.spark,
        lambda: evaluate(
            with_probability(entries.where(~is_train), model),
            label,
            "probability",
            train_stats["share"],
        ),
        lambda: model.save(model_path),
    )
    warehouse.commit(notes={MODEL_METADATA_KEY: {"location": model_path, **metrics}})
    return scored


def score_entries(
    catalogue: DataFrame, records: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Score entries with the latest model saved in the warehouse."""
    metadata = warehouse.note(MODEL_METADATA_KEY)
    if metadata is None:
        raise LookupError(f"no endangerment model was saved in {warehouse.root}")
    return with_probability(
        build_entry_features(catalogue, records),
        LogisticRegressionModel.load(metadata["location"]),
    )


def predict_endangerment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the endangerment classifier and score unassessed languages."""
    return train_endangerment_model(
        *read_tables(spark, data_dir, "languages", "people_groups"),
        Warehouse(spark, output_dir),
    )
