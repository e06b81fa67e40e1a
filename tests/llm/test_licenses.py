"""Tests for scanning license notices, SPDX tags and SPDX expressions. All notices are synthetic."""

import random
import re

import pytest

from seatwright.llm import queries, queries_sql
from seatwright.llm.licenses.catalog import LICENSES
from seatwright.llm.licenses.expressions import to_postfix
from seatwright.llm.licenses.scan import scan_licenses
from tests.comparing import assert_matches_sql, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    make_documents_df,
    with_colliding_columns,
)

SPDX_TAG = "SPDX-License-Identifier:"

LICENSE_SCORE_CASES = {
    "Nothing to see; submit license plates, MIT licensed.": ([], 0.5),
    "Released under the MIT\n--License.": (["mit"], 1.0),
    "All rights reserved.": (["all-rights-reserved"], 0.0),
    "All rights reserved. BSD License": (["all-rights-reserved", "bsd"], 1.0),
    "Apache License, or see the General Public License": (["apache", "gpl"], 0.4),
    "GNU Lesser General Public License": (["gpl", "lgpl"], 0.6),
    "Licensed under CC BY-NC 4.0.": (["cc-by", "cc-by-nc"], 0.1),
    "Creative Commons Attribution-NoDerivs 3.0": (["cc-by", "cc-by-nd"], 0.1),
    "Creative Commons Attribution-Non-Commercial 4.0": (["cc-by", "cc-by-nc"], 0.1),
    "Photo: CC BY 2.5": (["cc-by"], 0.9),
    "Please cc by Friday. All rights reserved.": (["all-rights-reserved"], 0.0),
    f"/* {SPDX_TAG} GPL-2.0-or-later OR MIT */": (["gpl", "mit"], 1.0),
    f"é {SPDX_TAG} MIT OR ISC AND GPL-3.0+\nAND x": (["gpl", "isc", "mit"], 1.0),
    f"{SPDX_TAG} (MIT OR ISC) AND GPL-3.0-only": (["gpl", "isc", "mit"], 0.4),
    f"{SPDX_TAG} GPL-2.0 WITH Classpath-exception-2.0": (["gpl"], 0.6),
    f"{SPDX_TAG} MIT\n{SPDX_TAG} MPL-2.0": (["mit", "mpl"], 0.7),
    f"{SPDX_TAG} LicenseRef-Own": (["unrecognized"], 0.2),
    f"{SPDX_TAG} (MIT OR": (["unrecognized"], 0.2),
    "An SPDX license identifier is short.": ([], 0.5),
}


@pytest.mark.parametrize(
    ("expression", "postfix"),
    [
        ("a or b and c with e", "a b c e with and or"),
        ("(a or b) and c", "a b or c and"),
        ("a and b and c -->", "a b and c and"),
        ("((a)) is the licence)", "a"),
        ("(" * 5000 + "a" + ")" * 5000, "a"),
        *(
            (malformed, None)
            for malformed in ["", "or a", "a or", "(a", "()", "(a or b) with e"]
        ),
    ],
    ids=lambda value: str(value)[:30],
)
def test_to_postfix_respects_operator_precedence(expression, postfix):
    assert to_postfix(expression) == (postfix and postfix.split())


def test_assigns_license_labels_and_openness_scores(spark):
    scanned_df = scan_licenses(make_documents_df(spark, enumerate(LICENSE_SCORE_CASES)))
    actual = rows(scanned_df, "text", "licenses", "openness")
    assert {text: tuple(result) for text, *result in actual} == LICENSE_SCORE_CASES


def test_notices_match_brute_force_phrase_search(spark):
    rng = random.Random(1)
    labels = {p: entry.label for entry in LICENSES for p in entry.phrases}
    fragments = [*labels, *" ".join(labels).upper().split(), "é", "x"]
    texts = [
        "".join(p + rng.choice(" \n-_x") for p in rng.choices(fragments, k=30))
        for _ in fragments
    ]

    def tokenize(text):
        return re.findall(r"[0-9a-z\x80-\xff]+", text.lower())

    def find_notices(tokens):
        candidates = ((pos, phrase) for pos in range(len(tokens)) for phrase in labels)
        return sorted(
            (n, p, labels[p])
            for n, p in candidates
            if tokens[n : n + len(tokenize(p))] == tokenize(p)
        )

    scanned_df = scan_licenses(make_documents_df(spark, enumerate(texts)))
    assert rows(scanned_df, "doc_id", "notices") == list(
        enumerate(map(find_notices, map(tokenize, texts)))
    )


def test_openness_scores_match_random_expression_trees(spark):
    rng = random.Random(2)
    license_scores = {
        name: entry.openness for entry in LICENSES for name in entry.identifiers
    }

    def generate_expression(depth, parent_is_and=False):
        if depth == 0 or rng.random() < 0.2:
            name, score = rng.choice(list(license_scores.items()))
            return rng.choice(
                [(name, score), (f"{name} WITH gcc-exception", max(score, 0.6))]
            )
        operator, agg_fn = rng.choice([(" AND ", min), (" OR ", max)])
        operands, scores = zip(
            *(generate_expression(depth - 1, agg_fn is min) for _ in range(2))
        )
        return ("({})" if parent_is_and and agg_fn is max else "{}").format(
            operator.join(operands)
        ), agg_fn(scores)

    expressions, expected = zip(*(generate_expression(4) for _ in range(300)))
    scanned_df = scan_licenses(
        make_documents_df(
            spark, enumerate(f"{SPDX_TAG} {expr}" for expr in expressions)
        )
    )
    assert rows(scanned_df, "doc_id", "openness") == list(enumerate(expected))


def test_handles_edge_case_rows_and_notices_at_end_of_long_text(spark):
    long_text = "word " * 500_000 + "mit license mit license"
    docs_df = make_documents_df(
        spark, [*enumerate(EDGE_CASE_TEXTS), (None, long_text), (None, long_text)]
    )
    scanned = scan_licenses(with_colliding_columns(docs_df)).toArrow()
    assert_colliding_columns_preserved(scanned)
    notices = [(500_000, "mit license", "mit"), (500_002, "mit license", "mit")]
    expected = [(n_words, []) for n_words in (0, 0, 0, 0, 1, 1, 1, 4)] + [
        (500_004, notices)
    ] * 2
    assert rows(scanned, "n_words", "notices") == expected
    assert scan_licenses(make_documents_df(spark, [])).collect() == []


def test_sample_base_notices_match_sql(spark, sample_dir):
    base_notices_df = queries.license_scan(spark, sample_dir).drop("labels", "score")
    assert_matches_sql(base_notices_df, sample_dir, queries_sql.BASE_NOTICES_SQL)
