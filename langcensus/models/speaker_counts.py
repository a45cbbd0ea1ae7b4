"""Predict a language's log10 speaker count from its catalogue entries."""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    lit,
    log,
    log1p,
    size,
    stddev_pop,
    substring,
    trim,
    when,
)

from langcensus.functions.codes import normalise_entry_code, is_valid_code
from langcensus.functions.entries import STATUS_COLUMNS, distinct_countries
from langcensus.functions.text import normalise_name, null_if_empty
from langcensus.models.features import (
    evaluate,
    primary_country,
    log_speakers,
    build_feature_columns,
    with_features,
    drop_training_summary,
)
from langcensus.operators.lineage import checkpoint_with_metrics
from langcensus.plans.codes import broadcast_known_codes
from langcensus.plans.speakers import get_valid_totals
from langcensus.sources.tables import read_tables
from langcensus.sources.warehouse import Warehouse

MODEL_METADATA_KEY = "models.speaker_counts"
HELD_OUT_SUFFIXES = ("a", "b", "c", "d", "e")

_NUM_HASH_FEATURES = 256
_RIDGE_PENALTY = 0.02


def build_code_features(catalogue: DataFrame) -> DataFrame:
    """Build a ``features`` vector per known code from its status shares, entry count, country counts and location."""
    entries = catalogue.select(
        normalise_entry_code().alias("iso639_3"),
        normalise_name("status").alias("status"),
        size(distinct_countries()).alias("countries"),
        null_if_empty(trim("macroareas")).alias("macroarea"),
        primary_country().alias("country"),
    )
    numeric = {
        **{
            column: avg(col("status").eqNullSafe(status).cast("int"))
            for column, status in STATUS_COLUMNS.items()
        },
        "entries": log(count("*")),
        "countries": avg(log1p("countries")),
    }
    categorical = {name: F.min(name) for name in ("macroarea", "country")}
    by_code = entries.where(is_valid_code("iso639_3")).groupBy("iso639_3")
    return with_features(
        by_code.agg(*build_feature_columns(numeric, categorical)), _NUM_HASH_FEATURES
    )


def predict_speaker_counts(
    catalogue: DataFrame, records: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Return ``predicted_log_speakers`` for each known code that is held out or has no positive speaker total.

    Fits a ridge regression on one row per code. The held-out error is logged and stored in the
    warehouse metadata under ``models.speaker_counts``.
    """
    label = col("log_speakers")
    is_train = label.isNotNull() & ~substring("iso639_3", -1, 1).isin(
        *HELD_OUT_SUFFIXES
    )
    totals = broadcast(get_valid_totals(records, broadcast_known_codes(catalogue)))
    features_df, train_stats = checkpoint_with_metrics(
        build_code_features(catalogue)
        .join(totals, "iso639_3", "left")
        .withColumn("log_speakers", log_speakers()),
        mean=avg(when(is_train, label)),
        spread=stddev_pop(when(is_train, label)),
    )
    if train_stats["spread"]:
        estimator = LinearRegression(
            labelCol="log_speakers", regParam=_RIDGE_PENALTY, solver="normal"
        )
        model = drop_training_summary(
            estimator.fit(features_df.where(is_train)), catalogue.sparkSession
        )
        scored = model.transform(features_df.where(~is_train))
    else:
        scored = features_df.where(~is_train).withColumn(
            "prediction", lit(train_stats["mean"]).cast("double")
        )
    estimates = scored.select(
        "iso639_3", label, F.round("prediction", 6).alias("predicted_log_speakers")
    )
    estimates, metrics = evaluate(
        estimates, label, "predicted_log_speakers", train_stats["mean"]
    )
    warehouse.commit(notes={MODEL_METADATA_KEY: metrics})
    return estimates


def estimate_speakers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate speaker counts for catalogued languages with no people-group records."""
    catalogue, records = read_tables(spark, data_dir, "languages", "people_groups")
    return predict_speaker_counts(catalogue, records, Warehouse(spark, output_dir))
