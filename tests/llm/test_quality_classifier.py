"""Tests for the quality classifier, a support vector machine on naive Bayes features (NBSVM)."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from seatwright.llm import queries
from seatwright.llm.quality import classifier
from seatwright.llm.quality.classifier import (
    TrainingConfig,
    score_quality,
    train_classifier,
)
from seatwright.llm.quality.indicators import NUM_FEATURES, IndicatorFeatures
from seatwright.llm.quality.linear_models import (
    fit_calibration,
    fit_linear_svm,
    sigmoid,
)
from seatwright.llm.support.arrays import offsets_to_segment_ids
from tests.comparing import rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    make_documents_df,
    flatten_texts,
    generate_corrupted_text,
    make_labels_df,
    generate_prose,
    read_pairs,
    with_colliding_columns,
)

TEXTS = [
    generate_corrupted_text(60, n) if n % 2 else generate_prose(60, n)
    for n in range(120)
]
TRAINING_LABELS = [(n, 1 - n % 2) for n in range(80)]


def test_coordinate_descent_finds_maximum_margin():
    examples = IndicatorFeatures(np.array([0, 1, 0]), np.arange(4))
    values = np.array([2.0, 2.0, 9.0])
    signs = np.array([1, -1, 1])
    weights, bias = fit_linear_svm(examples, values, signs, np.arange(3), cost=100)
    assert [*weights[:2], bias] == pytest.approx([0.5, -0.5, 0], abs=0.02)


def test_calibration_recovers_slope_and_intercept():
    rng = np.random.default_rng(1)
    margins = rng.normal(size=20_000)
    is_positive = rng.random(20_000) < sigmoid(3 * margins - 1)
    assert fit_calibration(margins, is_positive) == pytest.approx((3, -1), abs=0.1)


def test_indicator_features_are_independent_of_other_texts_in_batch():
    single = IndicatorFeatures.of(flatten_texts("b b c"))
    batched = IndicatorFeatures.of(flatten_texts("a b", "", "b b c"))
    assert list(single.features) == list(batched.features[batched.offsets[2] :])
    assert list(single.values()) == list(batched.values()[batched.offsets[2] :])


def test_classifies_unseen_and_long_texts_despite_edge_case_rows(spark):
    texts = [
        *TEXTS,
        generate_prose(200_000, 1),
        generate_corrupted_text(200_000, 1),
        *EDGE_CASE_TEXTS,
    ]
    docs = with_colliding_columns(
        make_documents_df(spark, [*enumerate(texts), (None, "no id"), (0, texts[0])])
    )
    labels = make_labels_df(
        spark,
        [*TRAINING_LABELS, (None, 0), (2, None), (4, 0), (6, 1), (122, 0), (999, 1)],
    )
    scored = score_quality(
        docs, train_classifier(docs, with_colliding_columns(labels))
    ).toArrow()
    assert_colliding_columns_preserved(scored)
    scores = dict(rows(scored, "doc_id", "quality_score"))
    assert scored.num_rows == len(texts) + 2 and all(
        0 <= s <= 1 for s in scores.values()
    )
    assert [scores[n] > 0.5 for n in range(122)] == [n % 2 == 0 for n in range(122)]
    assert scores[122] == scores[123]


@pytest.mark.parametrize("bound", [{"max_examples": 30}, {"max_indicators": 3500}])
def test_training_sample_is_capped_but_feature_counts_use_all_labeled_rows(
    spark, bound
):
    docs = make_documents_df(spark, enumerate(TEXTS))
    config = TrainingConfig(**bound)
    training_data = classifier._build_training_data(
        docs, make_labels_df(spark, TRAINING_LABELS).toDF("doc_id", "label"), config
    )
    counts, examples, sample = classifier._collect_training_data(
        training_data.toArrow()
    )
    assert 25 <= len(sample) <= config.max_examples
    assert len(examples.features) <= config.max_indicators
    for label in (0, 1):
        features = IndicatorFeatures.of(
            flatten_texts(*TEXTS[1 - label : 80 : 2])
        ).features
        assert (counts[label] == np.bincount(features, minlength=counts.shape[1])).all()


@pytest.mark.parametrize(("marks", "score"), [([], 0.5), ([(0, 1), (2, 1)], 0.75)])
def test_score_is_constant_when_a_label_class_is_missing(spark, marks, score):
    docs = make_documents_df(spark, enumerate(TEXTS[:3]))
    model = train_classifier(docs, make_labels_df(spark, marks))
    assert (
        rows(score_quality(docs, model), "quality_score")
        == [(pytest.approx(score),)] * 3
    )
    assert score_quality(make_documents_df(spark, []), model).collect() == []


def test_log_odds_correlate_with_dense_reference_margins(spark):
    # Flip a few labels so that the classes overlap.
    labels = [(n, quality ^ (n % 13 == 0)) for n, quality in TRAINING_LABELS]
    docs = make_documents_df(spark, enumerate(TEXTS))
    indicators = IndicatorFeatures.of(flatten_texts(*TEXTS))
    model = train_classifier(docs, make_labels_df(spark, labels))

    active_features, columns = np.unique(indicators.features, return_inverse=True)
    dense = np.zeros((len(TEXTS), len(active_features)))
    dense[offsets_to_segment_ids(indicators.offsets), columns] = indicators.values()
    signs = np.array([2 * quality - 1 for _, quality in labels])
    pos_counts, neg_counts = (
        (dense[: len(labels)][signs == sign] > 0).sum(axis=0) for sign in (1, -1)
    )
    log_ratios = np.log(
        (pos_counts + 1)
        / (pos_counts.sum() + NUM_FEATURES)
        / (neg_counts + 1)
        * (neg_counts.sum() + NUM_FEATURES)
    )
    scaled = np.column_stack([dense * log_ratios, np.ones(len(TEXTS))])
    signed = scaled[: len(labels)] * signs[:, None]
    duals = np.zeros(len(labels))
    gram_matrix = signed @ signed.T
    step_size = 1 / np.linalg.norm(gram_matrix, 2)
    for _ in range(5000):
        duals = np.clip(duals + step_size * (1 - gram_matrix @ duals), 0, 1)
    assert (
        np.corrcoef(scaled @ (duals @ signed), model.log_odds(indicators))[0, 1] > 0.999
    )


def test_held_out_labels_do_not_affect_scores(spark):
    docs = make_documents_df(spark, enumerate(TEXTS))
    labels = make_labels_df(spark, TRAINING_LABELS)
    flipped_quality = F.when(queries.fold_id() == 0, 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    actual = queries.with_quality_scores(
        docs, labels.withColumn("quality", flipped_quality)
    )
    assert rows(actual) == rows(queries.with_quality_scores(docs, labels))


def test_held_out_sample_accuracy_meets_threshold(spark, sample_dir):
    held_out = queries.quality_classifier(spark, sample_dir).filter("held_out")
    predicted = dict(rows(held_out, "doc_id", "predicted"))
    labels = read_pairs(sample_dir, "labels", "doc_id", "quality")
    is_correct = [
        predicted[doc_id] == quality
        for doc_id, quality in labels
        if doc_id in predicted
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct) > 0
