"""Tests for text statistics and the decision lists learned from them."""

import random
from itertools import pairwise
from math import log2

import pyarrow as pa
from pyspark.sql import functions as F

from seatwright.llm import queries, queries_sql
from seatwright.llm.quality.decision_lists import (
    Condition,
    DecisionList,
    learn_decision_list,
)
from seatwright.llm.quality.statistics import with_statistics
from tests.comparing import assert_matches_sql, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    make_documents_df,
    generate_corrupted_text,
    make_labels_df,
    generate_prose,
    read_pairs,
    table,
    with_colliding_columns,
)

TEXT_STATS_CASES = {
    None: (0, 0, 0, 0, 0),
    " \n \n": (0, 0, 0, 0, 0),
    "a a a": (3, 3, 0, 0, 0),
    "a a a a": (4, 4, 0, 0, 4),
    "a b c x a\nb c": (7, 7, 0, 0, 6),
    "<é😀>\n\n<é😀>\n\n<é😀>\r\n# |": (4, 15, 8, 1, 0),
    "x y z " * 100_000 + "end": (300_001, 300_003, 0, 0, 300_000),
}


def test_statistics_for_edge_cases_and_long_texts(spark):
    docs = with_colliding_columns(
        make_documents_df(spark, [(None, text) for text in TEXT_STATS_CASES])
    )
    statistics = with_statistics(docs).filter("n_repeat_words >= 0").toArrow()
    assert_colliding_columns_preserved(statistics)
    columns = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    assert {
        text: tuple(counts) for text, *counts in rows(statistics, "text", *columns)
    } == TEXT_STATS_CASES


def make_stats_df(spark, records):
    """Build a statistics DataFrame from rows of doc_id and symbol, capital and digit percentages."""
    column_types = dict.fromkeys(
        ["doc_id", "n_symbols", "n_capitals", "n_digits"], pa.int64()
    )
    constant_columns = dict.fromkeys(
        ["n_words", "word_chars", "n_distinct_words", "n_lines"], F.lit(100)
    )
    constant_columns |= dict.fromkeys(["n_repeat_words", "n_dup_lines"], F.lit(0))
    return table(spark, records, **column_types).withColumns(constant_columns)


def reference_rules(examples):
    """Learn rules by brute-force sequential covering, evaluating every condition on every row."""

    def generate_splits(covered):
        for feature in ("capital_percent", "digit_percent", "symbol_percent"):
            for lower, upper in pairwise(sorted({row[feature] for row in covered})):
                for is_above in (True, False):
                    matched = [
                        row for row in covered if (row[feature] > lower) == is_above
                    ]
                    yield Condition(feature, is_above, (lower + upper) // 2), matched

    def foil_gain(matched, covered):
        labels, parent_labels = (
            [r["bad"] for r in subset if not r["held"]] for subset in (matched, covered)
        )
        num_bad = sum(labels)
        return (
            num_bad
            * log2(num_bad / len(labels) / (sum(parent_labels) / len(parent_labels)))
            if num_bad >= 3
            else 0
        )

    while True:
        covered, rule, candidates = examples, (), [(0, (), [])]
        while splits := [
            split
            for split in generate_splits(covered)
            if foil_gain(split[1], covered) > 0
        ]:
            condition, covered = max(
                splits, key=lambda split: foil_gain(split[1], covered)
            )
            rule += (condition,)
            candidates.append(
                (sum(2 * r["bad"] - 1 for r in covered if r["held"]), rule, covered)
            )
        _, rule, covered = max(candidates, key=lambda candidate: candidate[0])
        if not rule:
            return
        yield rule
        examples = [row for row in examples if row not in covered]


def test_learned_rules_and_tie_breaking_match_reference(spark):
    rng, examples = random.Random(3), []
    for doc_id, is_held_out in rows(
        spark.range(600).selectExpr("id", "pmod(xxhash64(id), 3) = 0")
    ):
        symbols = rng.randrange(30)
        digits = rng.randrange(30)
        percentages = {
            "symbol_percent": symbols,
            "capital_percent": symbols,
            "digit_percent": digits,
        }
        is_bad = abs(symbols - digits) + rng.gauss(0, 3) > 15
        examples.append(
            {"doc_id": doc_id, **percentages, "bad": is_bad, "held": is_held_out}
        )
    statistics = make_stats_df(spark, [tuple(row.values()) for row in examples])
    labels = make_labels_df(
        spark, [(row["doc_id"], 1 - row["bad"]) for row in examples]
    )
    learned_rules = learn_decision_list(statistics, labels).rules
    assert learned_rules == tuple(reference_rules(examples)) and len(learned_rules) > 1
    assert "symbol" not in str(learned_rules)


def test_recovers_ground_truth_rules_in_order_despite_label_noise(spark):
    rng = random.Random(1)
    records = [(n, *(10 * rng.randrange(10) for _ in range(3))) for n in range(6000)]
    labels = [
        (
            n,
            int(
                (digits >= 70 or (symbols >= 60 and capitals <= 30))
                == (rng.random() < 0.02)
            ),
        )
        for n, symbols, capitals, digits in records
    ]
    decision_list = learn_decision_list(
        make_stats_df(spark, records), make_labels_df(spark, labels)
    )
    assert [sorted(map(str, rule)) for rule in decision_list.rules] == [
        ["digit_percent > 65"],
        ["capital_percent <= 35", "symbol_percent > 55"],
    ]


def test_ignores_invalid_labels_and_rejects_unseen_low_quality_texts(spark):
    texts = [
        generate_corrupted_text(80, n) if n % 2 else generate_prose(80, n)
        for n in range(200)
    ]
    docs = make_documents_df(
        spark, [*enumerate(texts + EDGE_CASE_TEXTS), (None, texts[0]), (0, texts[0])]
    )
    labels = [(n, 1 - n % 2) for n in range(150)] + [
        (None, 0),
        (2, None),
        (4, 0),
        (6, 1),
        (8, 7),
    ]
    statistics = with_statistics(with_colliding_columns(docs))
    classified = (
        learn_decision_list(statistics, make_labels_df(spark, labels))
        .apply(statistics)
        .toArrow()
    )
    assert_colliding_columns_preserved(classified)
    kept_ids = [
        doc_id for doc_id, is_kept in rows(classified, "doc_id", "kept") if is_kept
    ]
    assert kept_ids == [None, 0, *range(0, 200, 2)]


def test_defaults_to_base_rules_without_labels_and_reports_first_matching_rule(spark):
    empty_statistics = with_statistics(make_documents_df(spark, []))
    assert (
        learn_decision_list(empty_statistics, make_labels_df(spark, []))
        == DecisionList()
    )
    decision_list = DecisionList(((Condition("symbol_percent", True, 9),),))
    texts = [
        "#",
        "# " * 60,
        generate_prose(60, 1).replace(" ", "## "),
        generate_prose(60, 1),
    ]
    classified = decision_list.apply(
        with_statistics(make_documents_df(spark, enumerate(texts)))
    )
    assert [reason for _, reason in rows(classified, "doc_id", "rejected_by")] == [
        "n_words < 50",
        "100 * n_repeat_words > 50 * n_words",
        "symbol_percent > 9",
        None,
    ]


def test_sample_results_match_sql_and_labels(spark, sample_dir):
    classified = queries.learned_quality_rules(spark, sample_dir)
    base_statistics = classified.drop("kept", "rejected_by")
    assert_matches_sql(base_statistics, sample_dir, queries_sql.BASE_STATISTICS_SQL)
    predicted = dict(rows(classified.filter("NOT base_failed"), "doc_id", "kept"))
    labels = read_pairs(sample_dir, "labels", "doc_id", "quality")
    is_correct = [
        predicted[doc_id] == bool(quality)
        for doc_id, quality in labels
        if doc_id in predicted
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct)


def test_rules_generalize_to_held_out_sample_labels(spark, sample_dir):
    docs, labels = (
        queries.read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    statistics = with_statistics(docs)
    classified = learn_decision_list(
        statistics, labels.filter(queries.fold_id() > 0)
    ).apply(statistics)
    held_out = rows(
        classified.join(labels.filter(queries.fold_id() == 0), "doc_id"),
        "kept",
        "quality",
    )
    assert (
        sum(is_kept == quality for is_kept, quality in held_out)
        >= 0.9 * len(held_out)
        > 0
    )


def test_rules_run_in_one_pass_without_python_udfs_or_shuffles(spark, sample_dir):
    docs = queries.read_table(spark, sample_dir, "documents")
    filtered_docs = DecisionList().apply(with_statistics(docs)).filter("kept")
    plan = filtered_docs._jdf.queryExecution().executedPlan().toString()
    assert plan.count("regexp_extract_all") == plan.count("sort_array") == 1
    assert not any(operator in plan for operator in ("Python", "Arrow", "Exchange"))
