"""A semi-supervised quality classifier that learns from few labels by co-training (Blum and Mitchell, 1998).

One classifier uses only the document text, and the other only the page metadata. In each round both score all
unlabelled documents, and the most confident predictions of each become pseudo-labels for the other. Their
calibrated log-odds are then weighted by how well they predict held-out labels, so that an uninformative view
does not degrade the result.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    row_number,
    struct,
    when,
    xxhash64,
)

from langcensus.llm.frames import (
    KEY,
    derive_columns,
    map_batches,
    with_key,
    exclude_keys,
)
from langcensus.llm.logistic import fit_logistic, compute_logits, sigmoid
from langcensus.llm.views import (
    VIEW_SCHEMA,
    ViewClassifier,
    fit_view,
    metadata_view,
    text_view,
)
from langcensus.operators.joins import lookup_join
from langcensus.operators.lineage import checkpoint, scratch_tables
from langcensus.session import pickle_module_by_value
from langcensus.sources.tables import create_local_dataframe

pickle_module_by_value(__name__)

VIEWS = ("content", "metadata")

_PSEUDO_LABEL_SCHEMA = (
    f"{KEY} long, target string, pupil string, label long, doubt double"
)


@dataclass(frozen=True)
class CoTrainingConfig:
    """Target labels and training limits for co-training.

    ``wanted`` maps each binary (0 or 1) label column to the predicted value required to keep a document.
    ``metadata`` lists the columns of the metadata view. The classifiers are fitted in a single process, on a
    seeded sample of at most ``max_labelled`` distinct labelled texts plus the pseudo-labels. Each of the
    ``rounds`` adds about ``growth`` pseudo-labels per label column and view, in proportion to the class priors.
    A pseudo-label is confident if its error probability is at most ``max_doubt`` times the error rate of always
    predicting its class.
    """

    wanted: Mapping[str, int] = field(default_factory=lambda: {"quality": 1})
    metadata: Sequence[str] = ("source", "lang", "n_chars")
    max_labelled: int = 10_000
    rounds: int = 2
    growth: int = 400
    max_doubt: float = 0.1


class _Model(NamedTuple):
    """Model for one label column: a classifier per view, their blending weights, and the positive class prior."""

    views: dict[str, ViewClassifier]
    blend: np.ndarray
    rate: float

    def logits(self, batch: pa.RecordBatch) -> np.ndarray:
        return np.column_stack([self.views[view].logits(batch[view]) for view in VIEWS])

    def share(self, label: int) -> float:
        return self.rate if label else 1 - self.rate


def classify(
    docs: DataFrame, labels: DataFrame, config: CoTrainingConfig = CoTrainingConfig()
) -> DataFrame:
    """Return ``doc_id``, ``keep`` and each label column's positive class probability for every row of ``docs``.

    ``<label>_score`` is the blended probability; ``<label>_by_content`` and ``<label>_by_metadata`` are the
    per-view probabilities. ``labels`` is joined on ``doc_id``. Labelled documents are scored like all others.

    Null text is treated as empty, texts are never truncated, and null is an ordinary metadata value. Null labels
    and labels with unknown or null ids are ignored. Multiple labels for one id are resolved by majority vote, and
    a tie leaves it unlabelled. Duplicate rows get equal scores. A score of exactly 0.5 is accepted, and without
    labels every score is 0.5. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    return _compute_scores(
        with_key(docs, content=["text", *config.metadata]), labels, config
    ).drop(KEY)


def filter_accepted(
    docs: DataFrame, labels: DataFrame, config: CoTrainingConfig = CoTrainingConfig()
) -> DataFrame:
    """Return the rows that ``classify`` marks as ``keep``, with all their columns."""
    keyed_df = with_key(docs, content=["text", *config.metadata])
    return exclude_keys(
        keyed_df, _compute_scores(keyed_df, labels, config).where("NOT keep")
    )


def _compute_scores(
    keyed_df: DataFrame, labels: DataFrame, config: CoTrainingConfig
) -> DataFrame:
    with scratch_tables(keyed_df.sparkSession, "cotraining") as materialize:
        features_df = materialize(_extract_features(keyed_df, labels, config))
        models = _co_train(features_df, config)

        def score_batch(batch: pa.RecordBatch) -> list[np.ndarray]:
            keep, scores = np.ones(len(batch), bool), []
            for target, model in models.items():
                view_logits = model.logits(batch)
                blended_logits = compute_logits(view_logits, model.blend)
                keep &= (
                    blended_logits >= 0
                    if config.wanted[target]
                    else blended_logits <= 0
                )
                scores += map(sigmoid, [blended_logits, *view_logits.T])
            return [keep, *scores]

        columns = [
            f"{target}_{suffix}"
            for target in models
            for suffix in ("score", *(f"by_{view}" for view in VIEWS))
        ]
        schema = ", ".join(["keep boolean", *(f"{name} double" for name in columns)])
        return checkpoint(
            derive_columns(
                features_df.select(KEY, "doc_id", *VIEWS),
                score_batch,
                schema,
                drop=VIEWS,
            )
        )


def _extract_features(
    keyed_df: DataFrame, labels: DataFrame, config: CoTrainingConfig
) -> DataFrame:
    """Compute both views of every document and join its ``labels``, so that no round has to reread the texts."""
    means = {
        target: avg((col(target).cast("int") != 0).cast("int"))
        for target in config.wanted
    }
    majority_votes = (
        when(mean != 0.5, (mean > 0.5).cast("long")).alias(target)
        for target, mean in means.items()
    )
    doc_labels_df = labels.groupBy("doc_id").agg(
        struct(*majority_votes).alias("labels")
    )
    df = keyed_df.select(
        KEY,
        "doc_id",
        "text",
        xxhash64("text").alias("draw"),
        metadata_view(keyed_df, config.metadata).alias("metadata"),
    )
    features_df = derive_columns(
        df,
        lambda batch: [text_view(batch["text"])],
        f"content {VIEW_SCHEMA}",
        drop=["text"],
    )
    return lookup_join(features_df, doc_labels_df, "doc_id", "left", source=keyed_df)


def _co_train(features_df: DataFrame, config: CoTrainingConfig) -> dict[str, _Model]:
    def collect_examples(keys_df: DataFrame) -> pa.Table:
        matched_df = features_df.join(broadcast(keys_df), KEY, "semi").dropDuplicates(
            [KEY]
        )
        return matched_df.drop("doc_id").toArrow().sort_by("draw")

    labelled_df = features_df.where(
        coalesce(*(col("labels")[target] for target in config.wanted)).isNotNull()
    )
    deduplicated_df = labelled_df.groupBy("draw").agg(F.min(KEY).alias(KEY))
    examples = collect_examples(
        deduplicated_df.orderBy("draw").limit(config.max_labelled).select(KEY)
    )
    gold_labels = {
        target: pd.Series(
            examples["labels"].combine_chunks().field(target), examples[KEY].to_numpy()
        ).dropna()
        for target in config.wanted
    }
    pseudo_labels = {(target, view): {} for target in config.wanted for view in VIEWS}
    models = _fit_models(examples, gold_labels, pseudo_labels)
    for _ in range(config.rounds):
        new_labels = _select_pseudo_labels(features_df, models, pseudo_labels, config)
        if not new_labels:
            break
        for key, target, student, label in new_labels:
            pseudo_labels[target, student][key] = label
        missing_keys = {key for key, *_ in new_labels} - set(examples[KEY].to_pylist())
        keys_df = create_local_dataframe(
            features_df.sparkSession, [(key,) for key in missing_keys], f"{KEY} long"
        )
        examples = pa.concat_tables([examples, collect_examples(keys_df)])
        models = _fit_models(examples, gold_labels, pseudo_labels)
    return models


def _fit_models(
    examples: pa.Table,
    gold_labels: Mapping[str, pd.Series],
    pseudo_labels: Mapping[tuple[str, str], dict[int, int]],
) -> dict[str, _Model]:
    """Fit each view on the gold labels and the pseudo-labels from the other view. Calibrate on gold labels only."""
    keys = pd.Index(examples[KEY].to_numpy())
    models = {}
    for target, y_true in gold_labels.items():
        classifiers, held_out = {}, {}
        for view in VIEWS:
            rows = keys.get_indexer(
                np.array([*y_true.index, *pseudo_labels[target, view]], np.int64)
            )
            labels = np.array([*y_true, *pseudo_labels[target, view].values()], float)
            features = examples[view].take(rows).combine_chunks()
            pa.default_memory_pool().release_unused()
            classifiers[view], held_out[view] = fit_view(features, labels, len(y_true))
        positive_rate = (y_true.sum() + 1) / (len(y_true) + 2)
        naive_bayes_prior = [-math.log(positive_rate / (1 - positive_rate)), 1, 1]
        weights = fit_logistic(
            np.column_stack(list(held_out.values())),
            y_true.to_numpy(float),
            1.0,
            naive_bayes_prior,
        )
        models[target] = _Model(classifiers, weights, positive_rate)
    pa.default_memory_pool().release_unused()
    return models


def _select_pseudo_labels(
    features_df: DataFrame,
    models: Mapping[str, _Model],
    pseudo_labels: Mapping[tuple[str, str], dict[int, int]],
    config: CoTrainingConfig,
) -> list[tuple[int, str, str, int]]:
    """Select each view's most confident new predictions on unlabelled documents as pseudo-labels for the other."""

    def find_candidates(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        keys = batch[KEY].to_numpy()
        for target, model in models.items():
            unlabelled = batch[target].is_null().to_numpy(zero_copy_only=False)
            for logits, student in zip(model.logits(batch).T, reversed(VIEWS)):
                label = (logits > 0).astype(np.int64)
                error_prob = sigmoid(-np.abs(logits))
                is_confident = error_prob <= config.max_doubt * np.where(
                    label, model.share(0), model.share(1)
                )
                rows = np.flatnonzero(
                    is_confident
                    & unlabelled
                    & ~np.isin(keys, list(pseudo_labels[target, student]))
                )
                constants = {
                    "target": pa.repeat(target, len(rows)),
                    "pupil": pa.repeat(student, len(rows)),
                }
                yield pa.record_batch(
                    {
                        KEY: keys[rows],
                        **constants,
                        "label": label[rows],
                        "doubt": error_prob[rows],
                    }
                )

    df = features_df.select(KEY, *VIEWS, "labels.*")
    rank = row_number().over(
        Window.partitionBy("target", "pupil", "label").orderBy("doubt", xxhash64(KEY))
    )
    top_df = (
        map_batches(df, find_candidates, _PSEUDO_LABEL_SCHEMA)
        .withColumn("place", rank)
        .where(col("place") <= config.growth)
    )
    return sorted(
        (key, target, student, label)
        for key, target, student, label, _, rank in top_df.collect()
        if rank <= math.ceil(config.growth * models[target].share(label))
    )
