"""Text quality classifier (NBSVM): a linear SVM on n-gram indicators scaled by Naive Bayes log-count ratios.

Tokens are words and runs of punctuation. Features are hashed token unigrams and bigrams, plus n-grams of token
*shapes*. Shapes encode case, punctuation and repetition rather than the word, so they generalise to unseen vocabulary.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridshare.llm.batches import (
    to_utf8_bytes,
    to_list_array,
    distinct_by_group,
    hash_ngrams,
    hash_spans,
    join_texts,
    map_texts,
    mix64,
    chunk_text_ranges,
    split_text_batches,
)
from gridshare.llm.corpus import sample_labelled_docs
from gridshare.sources.tables import Scratch

FEATURE_BITS = 20
TOKEN_NGRAMS = (1, 2)
SHAPE_NGRAMS = (2, 4, 8)

_SPACE, _MARK, _LOWER, _UPPER, _DIGIT = range(5)
_KINDS = dict.fromkeys(string.whitespace, _SPACE) | dict.fromkeys(
    string.punctuation, _MARK
)
_KINDS |= dict.fromkeys(string.ascii_uppercase, _UPPER) | dict.fromkeys(
    string.digits, _DIGIT
)
_BYTE_KINDS = bytes(_KINDS.get(chr(code), _LOWER) for code in range(256))

# Coordinate descent stops when no example's projected gradient exceeds this, the usual criterion for hinge loss.
_TOLERANCE = 0.1

# Every nth example is held out of a separate fit to calibrate margins into probabilities.
_CALIBRATION_STRIDE = 5


@dataclass(frozen=True)
class QualityModel:
    """A log-count ratio and a weight for each hashed feature. Takes 8 MB regardless of the training data."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float = 2.0

    def score(self, text: Column | str) -> Column:
        """Return the probability that each full text is high quality. Null is scored as an empty string."""

        @F.arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            margins = [
                self.margins(*extract_ngram_features(texts[start:end]))
                for start, end in chunk_text_ranges(texts)
            ]
            return pa.array(
                (1 + np.tanh(self.slope * np.concatenate([[], *margins]) / 2)) / 2
            )

        # Mark the UDF nondeterministic so Spark does not re-evaluate it for each reference to the column.
        return quality_score.asNondeterministic()(text)

    def margins(self, features: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Compute each text's margin from its ``counts`` features, L2-normalized to avoid a bias towards long texts."""
        starts = np.cumsum(counts) - counts
        scaled = self.ratios[features].astype(np.float64)
        norms = np.sqrt(np.add.reduceat(scaled * scaled, starts))
        return (
            np.add.reduceat(scaled * self.weights[features], starts)
            / np.maximum(norms, 1e-12)
            + self.bias
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 12_000,
    max_features: int = 20_000_000,
    cost: float = 1.0,
) -> QualityModel:
    """Train a quality model on the texts in ``docs`` and ``labels`` (``doc_id``, ``label``: 1 for good, 0 for bad).

    To bound memory, training uses a hash-based sample of at most ``max_examples`` full texts and ``max_features``
    features in total. ``cost`` is the SVM penalty for margin violations (C). Null labels and labels without a matching
    document are ignored. If only one class is present, it is always predicted; with no examples every score is 0.5.
    Duplicate ids produce one example, null text is treated as empty, and extra columns are ignored.
    """
    examples, targets = _collect_training_sample(
        docs, labels, max_examples, max_features
    )
    holdout_mask = np.arange(len(targets)) % _CALIBRATION_STRIDE == 0
    model = _fit_nbsvm(examples, targets, cost)
    calibration_model = _fit_nbsvm(
        [
            example
            for example, is_holdout in zip(examples, holdout_mask)
            if not is_holdout
        ],
        targets[~holdout_mask],
        cost,
    )
    margins = np.array(
        [
            calibration_model.margins(example, np.array([len(example)]))[0]
            for example in examples[::_CALIBRATION_STRIDE]
        ]
    )
    slopes = np.geomspace(0.25, 8, 31)
    losses = np.logaddexp(0, -np.outer(slopes, margins * targets[holdout_mask])).sum(
        axis=1
    )
    # The last term regularizes the slope towards its default, which dominates when there are few examples.
    return replace(
        model,
        slope=float(slopes[(losses + np.log(slopes / model.slope) ** 2).argmin()]),
    )


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows whose ``text`` scores at least ``min_score``, preserving all columns and duplicates."""
    return docs.filter(model.score("text") >= min_score)


def extract_ngram_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct features, concatenated, and the count per text. Every text has a length feature."""
    data, offsets = join_texts(to_utf8_bytes(texts))
    byte_kinds = np.frombuffer(data.translate(_BYTE_KINDS), np.uint8)
    boundaries = np.flatnonzero(
        np.diff(np.minimum(byte_kinds, _LOWER), prepend=np.uint8(_SPACE)) != 0
    )
    token_runs = np.flatnonzero(byte_kinds[boundaries] != _SPACE)
    starts = boundaries[token_runs]
    ends = boundaries[token_runs + 1]
    n_tokens = np.diff(np.searchsorted(starts, offsets))
    text_idx = np.repeat(np.arange(len(texts)), n_tokens)

    tokens = hash_spans(data, starts, ends)
    is_repeat = np.zeros(len(tokens), np.uint8)
    is_repeat[1:] = (tokens[1:] == tokens[:-1]) & (text_idx[1:] == text_idx[:-1])
    first_kind = byte_kinds[starts]
    last_kind = byte_kinds[ends - 1]
    shapes = np.where(
        first_kind == _MARK,
        ~tokens,
        mix64((first_kind + 8 * last_kind + 64 * is_repeat).astype(np.uint64)),
    )

    feature_text_idx = [np.arange(len(texts))]
    hashes = [mix64(~np.log2(n_tokens + 1).astype(np.uint64))]
    for sequence, sizes in ((tokens, TOKEN_NGRAMS), (shapes, SHAPE_NGRAMS)):
        for size in sizes:
            ngrams = hash_ngrams(sequence, size)
            in_same_text = text_idx[: len(ngrams)] == text_idx[size - 1 :]
            feature_text_idx.append(text_idx[: len(ngrams)][in_same_text])
            hashes.append(ngrams[in_same_text])
    buckets = np.concatenate(hashes) >> (64 - FEATURE_BITS)
    features, counts = distinct_by_group(
        np.concatenate(feature_text_idx), buckets, len(texts)
    )
    return features.view(np.int64), counts


def _collect_training_sample(
    docs: DataFrame, labels: DataFrame, max_examples: int, max_features: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Collect the features and +1/-1 labels of the sampled texts, ordered deterministically by ``doc_id`` hash."""

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            features, counts = extract_ngram_features(batch["text"])
            feature_cols = {
                "size": counts,
                "features": to_list_array(features.astype(np.int32), counts),
            }
            yield pa.record_batch(
                {"lot": batch["lot"], "sign": batch["sign"]} | feature_cols
            )

    sample = sample_labelled_docs(docs.select("doc_id", "text"), labels, max_examples)
    texts = sample.selectExpr(
        "xxhash64(doc.doc_id) AS lot", "if(label = 1, 1D, -1D) AS sign", "doc.text"
    )
    with Scratch() as scratch:
        featurized = scratch.store(
            map_texts(
                texts,
                featurize,
                "lot bigint, sign double, size bigint, features array<int>",
            )
        )
        sizes = featurized.select("lot", "size").toArrow().sort_by("lot")
        over_limit_hashes = sizes["lot"].to_numpy()[
            np.cumsum(sizes["size"].to_numpy()) > max_features
        ]
        table = (
            featurized.filter(F.col("lot") < int(over_limit_hashes[0]))
            if len(over_limit_hashes)
            else featurized
        ).toArrow()
    order = np.argsort(table["lot"].to_numpy())
    examples = [features.values.to_numpy() for features in table["features"]]
    return [examples[index] for index in order], table["sign"].to_numpy()[order]


def _fit_nbsvm(
    examples: list[np.ndarray], targets: np.ndarray, cost: float
) -> QualityModel:
    ratios = log_count_ratios(examples, targets)
    weights, bias = dual_coordinate_descent(examples, targets, ratios, cost)
    return QualityModel(ratios.astype(np.float32), weights.astype(np.float32), bias)


def log_count_ratios(examples: list[np.ndarray], targets: np.ndarray) -> np.ndarray:
    """Compute the log ratio of each feature's relative document frequency in good versus bad texts.

    Both classes use the same additive smoothing, so unseen features have a log ratio of zero.
    """
    doc_freqs = np.zeros((2, 1 << FEATURE_BITS))
    classes = (targets > 0).astype(int)
    class_counts = np.bincount(classes, minlength=2)
    for features, class_idx in zip(examples, classes):
        doc_freqs[class_idx, features] += 1 / class_counts[class_idx]
    log_freq_bad, log_freq_good = np.log(doc_freqs + 1 / max(class_counts.min(), 1))
    return log_freq_good - log_freq_bad


def dual_coordinate_descent(
    examples: list[np.ndarray], targets: np.ndarray, ratios: np.ndarray, cost: float
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimise half their squared L2 norm plus ``cost`` times the total hinge loss.

    Each step solves exactly for the dual variable of one example, which is bounded by 0 and ``cost``.
    """
    weights, bias = np.zeros(len(ratios)), 0.0
    duals = np.zeros(len(examples))
    norms = [np.linalg.norm(ratios[features]) for features in examples]
    rng = np.random.default_rng(0)
    max_violation = np.inf
    while max_violation > _TOLERANCE:
        max_violation = 0.0
        for index in rng.permutation(len(examples)):
            features, target, dual = (
                examples[index].astype(np.intp),
                targets[index],
                duals[index],
            )
            scaled = ratios[features] / (norms[index] or 1)
            gradient = target * (scaled @ weights[features] + bias) - 1
            new_dual = min(max(dual - gradient / (2 if norms[index] else 1), 0), cost)
            if new_dual != dual:
                max_violation = max(max_violation, abs(gradient))
                duals[index] = new_dual
                weights[features] += (new_dual - dual) * target * scaled
                bias += (new_dual - dual) * target
    return weights, float(bias)
