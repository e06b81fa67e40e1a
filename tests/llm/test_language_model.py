"""Tests for the Kneser-Ney model against a dictionary-based reference implementation."""

import zlib
from collections import Counter, defaultdict
from math import log10
from statistics import mean

import pytest

from seatwright.llm import queries
from seatwright.llm.language_model import hash_arrays, routing
from seatwright.llm.language_model.scoring import score_texts
from seatwright.llm.language_model.training import load_ngram_model, train_ngram_model
from seatwright.llm.support import exchange
from tests.comparing import rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    make_documents_df,
    generate_prose,
    read_pairs,
    with_colliding_columns,
)


def tokens(text):
    return [*(text or "").encode().lower().split(), "end"]


class ReferenceKneserNey:
    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        for length in range(order, 0, -1):
            self.discounts[length] = self.estimate(Counter(counts.values()))
            lower_order_counts = Counter()
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
                lower_order_counts[ngram[1:]] += (
                    count if ngram[1:2] == ("begin",) else 1
                )
            counts = lower_order_counts
        self.sums = {
            context: (
                sum(word_counts.values()),
                sum(self.discount(context, c) for c in word_counts.values()),
            )
            for context, word_counts in self.followers.items()
        }

    @staticmethod
    def estimate(n):
        if all(n[k] for k in (1, 2, 3, 4)):
            discounts = [
                k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                for k in (1, 2, 3)
            ]
            if min(discounts) > 0:
                return [0, *discounts]
        return [0, 0.5, 1, 1.5]

    def grams(self, text):
        padded = ["begin"] * (self.order - 1) + tokens(text)
        return zip(*(padded[i:] for i in range(self.order)))

    def discount(self, context, count):
        return self.discounts[len(context) + 1][min(count, 3)]

    def probability(self, context, word):
        uniform_prob = 1 / (len(self.followers[()]) + 1)
        backoff_prob = self.probability(context[1:], word) if context else uniform_prob
        if context not in self.sums:
            return backoff_prob
        count, (total, discount_mass) = (
            self.followers[context].get(word, 0),
            self.sums[context],
        )
        return (
            count - self.discount(context, count) + discount_mass * backoff_prob
        ) / total

    def score(self, text):
        return sum(
            log10(self.probability(ngram[:-1], ngram[-1])) for ngram in self.grams(text)
        )


def test_reference_probabilities_sum_to_one():
    reference = ReferenceKneserNey([generate_prose(400, seed) for seed in range(5)], 3)
    for context in [("begin", "begin"), (b"an", b"er"), (b"never", b"seen")]:
        vocabulary = [*reference.followers[()], b"unknown"]
        assert sum(
            reference.probability(context, word) for word in vocabulary
        ) == pytest.approx(1)


@pytest.mark.parametrize("order", [1, 2, 4])
def test_scores_match_reference_for_edge_case_duplicate_and_long_texts(spark, order):
    texts = [
        *EDGE_CASE_TEXTS,
        "An ER an er",
        generate_prose(2000, 1),
        "spam and " * 100_000,
    ]
    train_rows = [*enumerate(texts), (None, "no id"), (3, texts[3])]
    model = train_ngram_model(
        with_colliding_columns(make_documents_df(spark, train_rows)), order
    )
    docs_df = make_documents_df(
        spark, [*train_rows, (99, generate_prose(300, 2) + " unheard of")]
    )
    scored = score_texts(with_colliding_columns(docs_df), model).toArrow()
    assert_colliding_columns_preserved(scored)

    reference = ReferenceKneserNey([text for _, text in train_rows], order)
    for text, score, perplexity in rows(
        scored, "text", "log10_probability", "perplexity"
    ):
        assert score == pytest.approx(reference.score(text))
        assert perplexity == pytest.approx(10 ** (-score / len(tokens(text))))


def test_saved_model_scores_match_when_workers_cannot_mount_directory(
    spark, tmp_path, monkeypatch
):
    docs_df = make_documents_df(spark, [(1, "a b a c")])
    model_dir = str(tmp_path / "model")
    model = train_ngram_model(docs_df, 2, model_dir)
    with pytest.raises(FileExistsError):
        train_ngram_model(docs_df, 2, model_dir)
    assert load_ngram_model(spark, model_dir) == model
    expected = rows(score_texts(docs_df, model))
    monkeypatch.setattr(hash_arrays, "_mounted_path", lambda folder: None)
    assert rows(score_texts(docs_df, model)) == expected


def test_scores_match_when_model_exceeds_copy_limit(spark, monkeypatch):
    texts = [
        *EDGE_CASE_TEXTS,
        *(f"{generate_prose(200, seed)} {'and so on ' * 30}" for seed in range(20)),
    ]
    docs_df = with_colliding_columns(
        make_documents_df(spark, [*enumerate(texts), (None, "no id"), (3, texts[3])])
    )
    expected = rows(
        score_texts(docs_df, train_ngram_model(docs_df.filter("doc_id < 20"), 2))
    )

    monkeypatch.setattr(hash_arrays, "_mounted_path", lambda folder: None)
    monkeypatch.setattr(hash_arrays, "MAX_COPIED_BYTES", 0)
    monkeypatch.setattr(spark.sparkContext, "addFile", None)
    monkeypatch.setattr(routing, "STRIP_BYTES", 3000)
    monkeypatch.setattr(routing, "STRIPS_PER_BUCKET", 5)
    monkeypatch.setattr(exchange, "_RECORDS_PER_HOP", 100)
    assert (
        rows(score_texts(docs_df, train_ngram_model(docs_df.filter("doc_id < 20"), 2)))
        == expected
    )


def test_model_trained_on_empty_corpus_assigns_probability_one(spark):
    model = train_ngram_model(make_documents_df(spark, []))
    assert rows(score_texts(make_documents_df(spark, [(1, "a b")]), model)) == [
        (1, "a b", 3, 0, 0, 0, 1)
    ]
    assert score_texts(make_documents_df(spark, []), model).collect() == []


def test_sample_scores_match_reference_models(spark, sample_dir):
    texts = dict(read_pairs(sample_dir, "documents", "doc_id", "text"))
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    train_texts = [text for doc_id, text in texts.items() if doc_id not in held_out_ids]
    reference = ReferenceKneserNey(train_texts, 3)
    unigram_counts = Counter(t for x in train_texts for t in tokens(x))
    total = unigram_counts.total()

    scored = rows(queries.kneser_ney_scores(spark, sample_dir))
    assert len(scored) == len(texts)
    for doc_id, *stats, baseline, score, _ in scored:
        token_counts = [unigram_counts[token] for token in tokens(texts[doc_id])]
        assert stats == [
            doc_id in held_out_ids,
            len(token_counts),
            sum(map(bool, token_counts)),
            total,
        ]
        unigram_probs = (
            (count + 0.5) / (total + 0.5 * (len(unigram_counts) + 1))
            for count in token_counts
        )
        assert (baseline, score) == pytest.approx(
            (sum(map(log10, unigram_probs)), reference.score(texts[doc_id]))
        )
    assert (
        mean(
            score - baseline
            for _, is_held_out, *_, baseline, score, _ in scored
            if is_held_out
        )
        > 0
    )
