"""A support vector machine with naive Bayes features (NBSVM; Wang and Manning, 2012).

Spark computes the per-class document frequency of each n-gram. Each n-gram's indicator feature is
scaled by the log-count ratio, and a linear model is fitted to the scaled features.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwright.llm.quality.indicators import NUM_FEATURES, IndicatorFeatures
from seatwright.llm.quality.linear_models import (
    fit_calibration,
    fit_linear_svm,
    sigmoid,
)
from seatwright.llm.support import exchange
from seatwright.llm.support.arrays import (
    list_array,
    occurrence_numbers,
    lengths_to_offsets,
)
from seatwright.llm.support.batches import annotate, iter_text_chunks
from seatwright.llm.support.documents import select_unambiguous_labels, text_bytes
from seatwright.llm.support.exchange import BLOCK_SCHEMA, Records
from seatwright.llm.support.texts import Texts
from seatwright.operators.bloom import BloomFilter
from seatwright.operators.joins import never_broadcast
from seatwright.session import get_shuffle_partitions
from seatwright.sources.scratch import materialize, scratch_scope

CALIBRATION_FOLDS = 3


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters and sample limits for classifier training.

    Attributes:
        smoothing: Additive smoothing applied to each n-gram count.
        cost: Weight of the hinge loss relative to the regularization term (the SVM's C).
        max_examples: Maximum number of examples, sampled by id hash, for the SVM fit, which runs
            in a single task. The n-gram counts still cover all labelled texts.
        max_indicators: Maximum total number of indicators in the sample. This bounds that task's
            memory regardless of text length.
    """

    smoothing: float = 1.0
    cost: float = 1.0
    max_examples: int = 8_000
    max_indicators: int = 8_000_000


@dataclass(frozen=True)
class QualityClassifier:
    """A linear model over indicator features that predicts the log odds of label 1."""

    weights: np.ndarray
    bias: float

    def log_odds(self, indicators: IndicatorFeatures) -> np.ndarray:
        """Return the log odds of label 1 for each text."""
        return (
            indicators.sums(self.weights[indicators.features] * indicators.values())
            + self.bias
        )


def _count_by_class(indicators: IndicatorFeatures, labels: np.ndarray) -> np.ndarray:
    """Return document frequencies with one row each for labels 0 and 1, ignoring other labels."""
    indicator_labels = np.repeat(labels.astype(np.int8), np.diff(indicators.offsets))
    features_by_class = (
        indicators.features[indicator_labels == label] for label in (0, 1)
    )
    return np.array(
        [
            np.bincount(features, minlength=NUM_FEATURES)
            for features in features_by_class
        ]
    )


def _aggregate_class_counts(labelled_docs: DataFrame) -> DataFrame:
    """Compute per-class document frequencies as packed blocks, pre-aggregating within each task."""
    num_buckets = get_shuffle_partitions(labelled_docs.sparkSession)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, NUM_FEATURES), np.int64)
        for rows, texts in iter_text_chunks(batches):
            counts += _count_by_class(
                IndicatorFeatures.of(texts), rows["label"].to_numpy()
            )
        flat_indices = np.flatnonzero(counts)
        records = {"cell": flat_indices, "texts": counts.ravel()[flat_indices]}
        yield exchange.scatter(records, flat_indices // 16 % num_buckets, num_buckets)

    def merge_counts(_: int, records: Records) -> Iterator[pa.RecordBatch]:
        sums = pa.table(records).group_by("cell").aggregate([("texts", "sum")])
        records = {
            "cell": sums["cell"].to_numpy(),
            "texts": sums["texts_sum"].to_numpy(),
        }
        yield pa.record_batch({"counts": [exchange.pack(records)]})

    partial_counts = labelled_docs.select(
        "label", text_bytes().alias("text")
    ).mapInArrow(count_partition, BLOCK_SCHEMA)
    return exchange.gather(partial_counts, num_buckets, merge_counts, "counts binary")


def _sample_examples(labelled_docs: DataFrame, config: TrainingConfig) -> DataFrame:
    """Sample ``features`` and ``label`` within the ``config`` limits, keyed by the hash ``lot``."""
    ids = labelled_docs.select("doc_id").distinct()
    sampled_ids = F.broadcast(
        ids.orderBy(F.xxhash64("doc_id")).limit(config.max_examples)
    )

    def extract_features(texts: Texts) -> dict:
        indicators = IndicatorFeatures.of(texts)
        return {"features": list_array(indicators.offsets, indicators.features)}

    examples = annotate(
        labelled_docs.join(sampled_ids, "doc_id"),
        "features array<int>",
        lambda: extract_features,
    )
    sample_key = F.xxhash64("doc_id", "features").alias("lot")
    examples = materialize(examples.select(sample_key, "label", "features"), "examples")
    sizes = examples.select("lot", F.size("features").alias("size")).distinct()
    sizes = np.array(sizes.orderBy("lot").take(config.max_examples), np.int64).reshape(
        -1, 2
    )
    keys_in_budget = sizes[np.cumsum(sizes[:, 1]) <= config.max_indicators, 0]
    is_sampled = (
        F.col("lot") <= int(keys_in_budget[-1]) if len(keys_in_budget) else F.lit(False)
    )
    return examples.filter(is_sampled).dropDuplicates(["lot"])


def _build_training_data(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Union the class counts and sampled examples into one DataFrame of bounded size.

    A Bloom filter on the labelled ids drops nearly all unlabelled texts before the shuffle.
    """
    labels = materialize(labels, "labels")
    key = "bigint(doc_id)"
    candidate_docs = BloomFilter.of(labels, key, labels.count()).thin_out(docs, key)
    labelled_docs = materialize(
        candidate_docs.join(never_broadcast(labels), "doc_id"), "labelled"
    )
    examples = _sample_examples(labelled_docs, config)
    return _aggregate_class_counts(labelled_docs).unionByName(
        examples, allowMissingColumns=True
    )


def _collect_training_data(
    training_data: pa.Table,
) -> tuple[np.ndarray, IndicatorFeatures, np.ndarray]:
    """Unpack the training data into class counts, example features and example labels."""
    counts = np.zeros((2, NUM_FEATURES), np.int64)
    for sums in map(exchange.unpack, training_data["counts"].drop_null().to_pylist()):
        counts.put(sums["cell"], sums["texts"])
    examples = training_data.drop("counts").drop_null().sort_by("lot")
    feature_lists = examples["features"].combine_chunks()
    offsets = lengths_to_offsets(feature_lists.value_lengths().to_numpy())
    return (
        counts,
        IndicatorFeatures(feature_lists.flatten().to_numpy(), offsets),
        examples["label"].to_numpy(),
    )


def _fit(
    counts: np.ndarray,
    examples: IndicatorFeatures,
    labels: np.ndarray,
    train_rows: np.ndarray,
    config: TrainingConfig,
) -> QualityClassifier:
    """Fit an uncalibrated SVM and fold the log-count ratios into its weights."""
    smoothed = counts + config.smoothing
    neg_log_probs, pos_log_probs = np.log(
        smoothed / smoothed.sum(axis=1, keepdims=True)
    )
    log_ratios = (pos_log_probs - neg_log_probs).astype(np.float32)
    values = log_ratios[examples.features] * examples.values()
    weights, bias = fit_linear_svm(
        examples, values, 2.0 * labels - 1, train_rows, config.cost
    )
    return QualityClassifier((weights * log_ratios).astype(np.float32), bias)


def _fit_calibrated(
    counts: np.ndarray,
    examples: IndicatorFeatures,
    labels: np.ndarray,
    config: TrainingConfig,
) -> QualityClassifier:
    """Fit a model and calibrate it to log odds, using out-of-fold margins if class sizes allow."""
    num_neg, num_pos = np.bincount(labels, minlength=2)
    if not num_neg or not num_pos:
        return QualityClassifier(
            np.zeros(NUM_FEATURES, np.float32), np.log((num_pos + 1) / (num_neg + 1))
        )
    model = _fit(counts, examples, labels, np.arange(len(labels)), config)
    margins = model.log_odds(examples)
    if min(num_neg, num_pos) >= CALIBRATION_FOLDS:
        folds = occurrence_numbers(labels) % CALIBRATION_FOLDS
        for is_held_out in (folds == fold for fold in range(CALIBRATION_FOLDS)):
            train_counts = counts - _count_by_class(
                examples, np.where(is_held_out, labels, -1)
            )
            fold_model = _fit(
                train_counts, examples, labels, np.flatnonzero(~is_held_out), config
            )
            margins[is_held_out] = fold_model.log_odds(examples)[is_held_out]
    slope, intercept = fit_calibration(margins, labels == 1)
    return QualityClassifier(
        model.weights * np.float32(slope), model.bias * slope + intercept
    )


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    config: TrainingConfig = TrainingConfig(),
) -> QualityClassifier:
    """Train a classifier on the documents whose ``doc_id`` is labelled 0 or 1 in ``labels``.

    Null ids and ids with null or conflicting labels are ignored. Duplicate labels count once.
    Duplicate documents each add to the n-gram counts, but form a single SVM example. Unless both
    classes are present, every text gets the smoothed prior of label 1 (0.5 with no examples).
    The model is fitted on an executor, and only its weights are collected to the driver.
    """

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if all_batches := list(batches):
            model = _fit_calibrated(
                *_collect_training_data(pa.Table.from_batches(all_batches)), config
            )
            yield pa.record_batch(
                {"weights": [model.weights.tobytes()], "bias": [model.bias]}
            )

    with scratch_scope(docs.sparkSession):
        training_data = _build_training_data(
            docs.select("doc_id", "text"),
            select_unambiguous_labels(labels, label_col),
            config,
        )
        model_rows = (
            training_data.repartition(1)
            .mapInArrow(fit_partition, "weights binary, bias double")
            .collect()
        )
    weights, bias = model_rows[0] if model_rows else (bytes(4 * NUM_FEATURES), 0.0)
    return QualityClassifier(np.frombuffer(weights, np.float32), bias)


def score_quality(docs: DataFrame, classifier: QualityClassifier) -> DataFrame:
    """Add ``quality_score``, the probability of label 1 based only on the document's full text.

    The broadcast model has a fixed size of 4 MB. A null or empty text is scored on the bias alone.
    Rows are scored independently, so duplicates are preserved and empty input gives empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (classifier.weights, classifier.bias)
    )

    def score(texts: Texts) -> dict:
        log_odds = QualityClassifier(*broadcast_model.value).log_odds(
            IndicatorFeatures.of(texts)
        )
        return {"quality_score": sigmoid(log_odds)}

    return annotate(docs, "quality_score double", lambda: score)
