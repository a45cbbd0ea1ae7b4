"""Shared feature engineering, training and evaluation helpers."""

import logging
from collections.abc import Mapping
from typing import TypeVar

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    get,
    lit,
    log10,
    log1p,
    size,
    substring,
    when,
    zeroifnull,
)

from langcensus.functions.codes import normalise_entry_code
from langcensus.functions.entries import distinct_countries
from langcensus.operators.lineage import checkpoint, checkpoint_with_metrics

log = logging.getLogger(__name__)

Model = TypeVar("Model")

# Safety limit on iterations. Training should run to convergence, so reaching this limit is an error.
MAX_STEPS = 2000

_NUMBER, _CATEGORY = "number_", "category_"
_LOGISTIC_SLOTS = 4096


class ConvergenceError(RuntimeError):
    """Raised when training does not converge within ``MAX_STEPS`` iterations."""


def is_held_out_entry() -> Column:
    """Return whether an entry is in the 20% holdout shared by all models: glottocodes ending in 0 or 1."""
    return substring("glottocode", -1, 1).isin("0", "1")


def with_speakers(catalogue: DataFrame, totals: DataFrame) -> DataFrame:
    """Add each entry's ``speaker_count``. The totals have one row per valid code, so they are broadcast."""
    return catalogue.withColumn("iso639_3", normalise_entry_code()).join(
        broadcast(totals), "iso639_3", "left"
    )


def log_speakers() -> Column:
    """Return the base-10 logarithm of ``speaker_count`` if it is positive, otherwise null."""
    return when(col("speaker_count") > 0, log10("speaker_count"))


def size_features() -> dict[str, Column]:
    """Return log-scaled speaker (relative to 10,000) and country counts, plus a missing-speakers flag."""
    return {
        "speakers": F.round(log_speakers() - 4, 1),
        "no_speakers": log_speakers().isNull(),
        "countries": log1p(size(distinct_countries())),
    }


def primary_country() -> Column:
    """Return the first country listed for an entry."""
    return get(distinct_countries(), 0)


def build_feature_columns(
    numbers: Mapping[str, Column], categories: Mapping[str, Column]
) -> list[Column]:
    """Cast feature columns and add the prefixes :func:`with_features` expects. Numeric nulls become 0."""
    return [
        *(
            zeroifnull(value.cast("double")).alias(_NUMBER + name)
            for name, value in numbers.items()
        ),
        *(
            value.cast("string").alias(_CATEGORY + name)
            for name, value in categories.items()
        ),
    ]


def with_features(rows: DataFrame, slots: int) -> DataFrame:
    """Replace the columns from :func:`build_feature_columns` with a ``features`` vector.

    Categories are hashed into ``slots`` buckets. Feature hashing needs no vocabulary, so the model
    has a fixed size and new categories need no refit.
    """
    numeric, categorical = (
        [name for name in rows.columns if name.startswith(prefix)]
        for prefix in (_NUMBER, _CATEGORY)
    )
    hasher = FeatureHasher(numFeatures=slots, inputCols=categorical, outputCol="hashed")
    assembler = VectorAssembler(inputCols=[*numeric, "hashed"], outputCol="features")
    return assembler.transform(hasher.transform(rows)).drop(
        *numeric, *categorical, "hashed"
    )


def fit_logistic(
    train_df: DataFrame, count: int, prior_std: float
) -> LogisticRegressionModel:
    """Fit a logistic regression for ``label`` on ``count`` rows, with a Gaussian prior on each coefficient.

    Duplicate rows are aggregated into one weighted row, so the cost per iteration depends on the number
    of distinct feature combinations, which plateaus, rather than on the number of entries.
    """
    weighted_df = with_features(
        train_df.groupBy(train_df.columns).count(), _LOGISTIC_SLOTS
    )
    estimator = LogisticRegression(
        family="binomial",
        weightCol="count",
        regParam=1 / (count * prior_std**2),
        standardization=False,
        maxIter=MAX_STEPS,
    )
    model = estimator.fit(checkpoint(weighted_df))
    require_convergence("the logistic regression", model.summary.totalIterations)
    return drop_training_summary(model, train_df.sparkSession)


def require_convergence(model_name: str, iterations: int) -> None:
    """Log the iteration count, or raise :class:`ConvergenceError` if it reached ``MAX_STEPS``."""
    if iterations >= MAX_STEPS:
        raise ConvergenceError(f"{model_name} did not converge in {iterations} steps")
    log.info("%s converged in %d steps", model_name, iterations)


def drop_training_summary(model: Model, spark: SparkSession) -> Model:
    """Drop a fitted model's training summary so that the model can be sent to executors.

    The summary references the session, which Spark 4.1 cannot serialise once it has observed metrics.
    """
    model._java_obj.setSummary(spark._jvm.scala.Option.empty())
    return model


def with_probability(
    rows: DataFrame, model: LogisticRegressionModel | None
) -> DataFrame:
    """Replace the feature columns with the positive-class ``probability``, or 0.5 if ``model`` is None."""
    features_df = with_features(rows, _LOGISTIC_SLOTS)
    passthrough_cols = features_df.drop("features").columns
    if model is None:
        return rows.select(*passthrough_cols, lit(0.5).alias("probability"))
    return model.transform(features_df).select(
        *passthrough_cols,
        F.round(vector_to_array("probability")[1], 6).alias("probability"),
    )


def evaluate(
    scored: DataFrame, label: Column, prediction_col: str, baseline: float | None
) -> tuple[DataFrame, dict]:
    """Checkpoint the scored rows; log and return the mean squared error of the model and of a constant baseline."""
    checkpointed, metrics = checkpoint_with_metrics(
        scored,
        held_out=F.count(label),
        error=avg(F.pow(label - col(prediction_col), 2)),
        constant_error=avg(F.pow(label - baseline, 2)),
    )
    log.info("held-out squared error of %s: %s", prediction_col, metrics)
    return checkpointed, metrics
