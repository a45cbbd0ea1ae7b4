"""Two independent feature views of a document (text and page metadata), and a calibrated classifier for either."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, floor, greatest, least, lit, log1p, struct
from pyspark.sql.types import NumericType

from langcensus.llm import arrays
from langcensus.llm.logistic import fit_logistic, compute_logits, sigmoid
from langcensus.llm.words import find_words, hash_spans, is_between, lower_case
from langcensus.session import pickle_module_by_value

pickle_module_by_value(__name__)

# A view holds a set of hashed tokens and a few numeric features (``measures``) of roughly unit scale.
VIEW_SCHEMA = "struct<tokens: array<int>, measures: array<float>>"

FOLDS = 5

# Smooth each token's odds toward the overall sample odds, using a prior worth this many documents.
_PRIOR_DOCUMENTS = 3

# Prior fraction of indicator ("telltale") tokens, P(label | indicator token), and the noisy-OR leak probability.
_TELLTALE_SHARE = 1e-4
_TELLTALE_RATE = 0.95
_UNEXPLAINED = 0.002

_PULL_TOLERANCE = 1e-4
_RIDGE = 0.05


def text_view(texts: pa.Array) -> pa.StructArray:
    """Return each full text's distinct word hashes, ignoring punctuation, and its character and repetition features."""
    data, offsets = arrays.from_binary(texts)
    lowered = lower_case(data)
    is_letter = is_between(lowered, "a", "z") | (data >= 128)
    is_digit = is_between(data, "0", "9")
    is_plain = (
        is_letter
        | is_digit
        | (data <= ord(" "))
        | (data == ord("."))
        | (data == ord(","))
    )
    starts, lengths, counts = find_words(
        np.where(is_letter, data, np.uint8(ord(" "))), offsets
    )
    hashes = hash_spans(lowered, starts, lengths)
    row_ids = arrays.parent_indices(counts)
    is_new = arrays.is_first_occurrence(hashes + row_ids)
    is_new_bigram = arrays.is_first_occurrence(
        hashes[1:] * arrays.MULTIPLIER + hashes[:-1] + row_ids[1:]
    )
    is_same_row = row_ids[1:] == row_ids[:-1]

    def byte_ratio(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), offsets)) / np.maximum(
            np.diff(offsets), 1
        )

    def word_ratio(matched_row_ids: np.ndarray) -> np.ndarray:
        return np.bincount(matched_row_ids, minlength=len(counts)) / np.maximum(
            counts, 1
        )

    is_symbol = np.append(~is_plain, [False, False])
    ratios = [
        byte_ratio(data != lowered),
        byte_ratio(is_digit),
        byte_ratio(~is_plain),
        byte_ratio(data == ord("\n")),
        word_ratio(row_ids[~is_new]),
        word_ratio(row_ids[1:][is_same_row & ~is_new_bigram]),
        word_ratio(row_ids[1:][is_same_row & (hashes[1:] == hashes[:-1])]),
        word_ratio(row_ids[lengths <= 3]),
        word_ratio(
            row_ids[is_symbol[starts + lengths] | is_symbol[starts + lengths + 1]]
        ),
    ]
    measures = np.column_stack(
        [*ratios, *np.sqrt(ratios), np.log1p(counts) / 10]
    ).astype(np.float32)
    tokens = arrays.as_lists(
        hashes[is_new].astype(np.int32),
        np.bincount(row_ids[is_new], minlength=len(counts)),
    )
    measures = arrays.as_lists(
        measures.ravel(), np.full(len(counts), measures.shape[1])
    )
    return pa.StructArray.from_arrays([tokens, measures], ["tokens", "measures"])


def metadata_view(docs: DataFrame, columns: Sequence[str]) -> Column:
    """Hash each column and their combination into tokens. Numeric columns are log-bucketed and also yield measures."""
    values, measures = [], []
    for name in columns:
        if isinstance(docs.schema[name].dataType, NumericType):
            magnitude = least(
                log1p(greatest(col(name).cast("double"), lit(0.0))), lit(50.0)
            )
            measures.append(magnitude / 10)
            values.append(floor(2 * magnitude))
        else:
            values.append(col(name))
    tokens = [F.hash(lit(name), value) for name, value in zip(columns, values)] + [
        F.hash(lit(""), *values)
    ]
    return struct(array(*tokens), array(*measures).cast("array<float>")).cast(
        VIEW_SCHEMA
    )


class ViewClassifier(NamedTuple):
    """Logistic regression over a view's numeric features and the token statistics looked up in ``tokens``."""

    tokens: pd.DataFrame
    weights: np.ndarray | None

    def logits(self, view: pa.StructArray) -> np.ndarray:
        """Return calibrated log-odds of the positive class, or zeros if there was no training data."""
        if self.weights is None:
            return np.zeros(len(view))
        tokens, counts, measures = _unpack_view(view)
        token_features = _aggregate_token_stats(
            self.tokens, self.tokens.index.get_indexer(tokens), counts
        )
        return compute_logits(np.hstack([measures, token_features]), self.weights)


def fit_view(
    view: pa.StructArray, labels: np.ndarray, num_trusted: int
) -> tuple[ViewClassifier, np.ndarray]:
    """Fit on all rows and calibrate on the first ``num_trusted``, also returning their out-of-fold log-odds.

    Each row's token features and prediction use statistics and weights fitted on the other folds.
    Platt scaling is fitted on those predictions and merged into the final weights.
    """
    if not len(labels):
        return ViewClassifier(pd.DataFrame(), None), np.zeros(0)
    tokens, counts, measures = _unpack_view(view)
    token_ids, vocab = pd.factorize(tokens)
    token_ids = token_ids.astype(np.int32)
    folds = [np.arange(len(labels)) % FOLDS == fold_id for fold_id in range(FOLDS)]

    token_features = np.zeros((len(labels), 6))
    oof_logits = np.zeros(len(labels))
    for fold in folds:
        in_fold = np.repeat(fold, counts)
        stats = _compute_token_stats(
            token_ids[~in_fold], counts[~fold], labels[~fold], len(vocab), labels.mean()
        )
        token_features[fold] = _aggregate_token_stats(
            stats, token_ids[in_fold], counts[fold]
        )
    features = np.hstack([measures, token_features])
    for fold in folds:
        oof_logits[fold] = compute_logits(
            features[fold], fit_logistic(features[~fold], labels[~fold], _RIDGE)
        )

    shift, scale = fit_logistic(
        oof_logits[:num_trusted, None], labels[:num_trusted], ridge=1.0, prior=[0, 1]
    )
    weights = scale * fit_logistic(features, labels, _RIDGE)
    weights[0] += shift
    stats = _compute_token_stats(
        token_ids, counts, labels, len(vocab), labels.mean()
    ).set_index(vocab)
    return (
        ViewClassifier(stats[stats["odds"] != 0], weights),
        shift + scale * oof_logits[:num_trusted],
    )


def _unpack_view(view: pa.StructArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    tokens, counts = arrays.from_lists(view.field("tokens"))
    measures = view.field("measures").flatten().to_numpy()
    return (
        tokens.to_numpy(),
        counts,
        measures.reshape(len(view), len(measures) // len(view)),
    )


def _compute_token_stats(
    token_ids: np.ndarray,
    counts: np.ndarray,
    labels: np.ndarray,
    vocab_size: int,
    positive_rate: float,
) -> pd.DataFrame:
    """Compute each token's association with the minority class.

    ``odds`` is a smoothed log-odds ratio. It works when the signal is spread across a text, but dilutes a single
    decisive word such as an insult. To cover that case, ``telltale`` is the posterior probability that the token
    almost always occurs with the label, and ``pull`` is the probability that it triggers the label on its own.
    ``pull`` comes from a noisy-OR model fitted by expectation-maximisation, which splits responsibility among a
    document's tokens and so discounts those that merely co-occur with a real trigger.
    """
    is_rare = labels == (positive_rate <= 0.5)
    rate = (is_rare.sum() + 1) / (len(labels) + 2)
    in_rare = np.repeat(is_rare, counts)
    freq = np.bincount(token_ids, minlength=vocab_size)
    rare_freq = np.bincount(token_ids[in_rare], minlength=vocab_size)
    common_freq = freq - rare_freq
    odds = np.log1p(rare_freq / (_PRIOR_DOCUMENTS * rate)) - np.log1p(
        common_freq / (_PRIOR_DOCUMENTS * (1 - rate))
    )
    odds[freq < 2] = 0
    log_likelihood_ratio = rare_freq * np.log(
        _TELLTALE_RATE / rate
    ) + common_freq * np.log((1 - _TELLTALE_RATE) / (1 - rate))
    indicator_prob = (
        _TELLTALE_RATE
        * sigmoid(log_likelihood_ratio + np.log(_TELLTALE_SHARE))
        * (odds > 0)
    )

    is_candidate = ((odds > 0) & (2 * rare_freq > freq))[token_ids[in_rare]]
    doc_idx = arrays.parent_indices(counts[is_rare])[is_candidate]
    candidate_idx, candidates = pd.factorize(token_ids[in_rare][is_candidate])
    trigger_prob = np.full(len(candidates), 0.1)
    prev_prob = 0.0
    while np.abs(trigger_prob - prev_prob).max(initial=0) > _PULL_TOLERANCE:
        label_prob = 1 - (1 - _UNEXPLAINED) * np.exp(
            np.bincount(doc_idx, np.log1p(-trigger_prob)[candidate_idx])
        )
        trigger_prob, prev_prob = (
            trigger_prob
            * np.bincount(candidate_idx, 1 / label_prob[doc_idx])
            / (freq[candidates] + _PRIOR_DOCUMENTS),
            trigger_prob,
        )
    trigger_prob = np.bincount(candidates, trigger_prob, vocab_size)
    return pd.DataFrame(
        {"odds": odds, "telltale": indicator_prob, "pull": trigger_prob},
        dtype=np.float32,
    )


def _aggregate_token_stats(
    stats: pd.DataFrame, token_ids: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Build per-row features from mean ``odds`` and the noisy-OR of ``telltale`` and of ``pull``. ID -1 is unknown."""
    row_ids = arrays.parent_indices(counts)

    def sum_by_row(values: pd.Series) -> np.ndarray:
        return np.bincount(row_ids, np.append(values, 0)[token_ids], len(counts))

    mean_odds = sum_by_row(stats["odds"]) / np.maximum(counts, 1)
    probs = [
        -np.expm1(sum_by_row(np.log1p(-stats[name]))) for name in ("telltale", "pull")
    ]
    power_features = (4 * prob**power for prob in probs for power in (1, 8))
    return np.column_stack([mean_odds, np.tanh(mean_odds), *power_features])
