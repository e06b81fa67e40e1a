"""Accuracy of estimates compared with exact results."""

import os
from collections import defaultdict

import pytest

from seatwright.plans import counting, estimates
from tests.comparing import rows
from tests.country import polling_timestamp, make_votes


def compute_exact_shares(spark, input_dir):
    totals = counting.party_votes(spark, input_dir)
    return {
        (election, party): 100 * n / total for election, party, n, total in rows(totals)
    }


def test_quick_count_samples_large_elections(spark):
    input_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    exact = compute_exact_shares(spark, input_dir)
    estimated = rows(estimates.quick_count_shares(spark, input_dir))
    assert estimated
    for election, party, _, sample_size, share in estimated:
        assert 19_000 <= sample_size <= 21_000
        assert share == pytest.approx(exact.get((election, party), 0), abs=2)


def test_quick_count_is_not_biased_by_row_order(spark, country):
    input_dir = country(votes=make_votes("second", 1, 1, {1: 30_000, 2: 10_000}))
    shares = dict(
        rows(
            estimates.quick_count_shares(spark, input_dir),
            "party_id",
            "estimated_share",
        )
    )
    assert shares == pytest.approx({1: 75, 2: 25}, abs=2)


def test_quick_count_is_exact_for_small_elections(spark, awkward_dir):
    exact = compute_exact_shares(spark, awkward_dir)
    elections = {e for e, _ in exact if e is not None}
    charted_parties = (1, 2, 3, 5, 6, 8)
    estimated = rows(estimates.quick_count_shares(spark, awkward_dir))
    assert {
        (election, party): share for election, party, *_, share in estimated
    } == pytest.approx(
        {
            (e, party): exact.get((e, party), 0)
            for e in elections
            for party in charted_parties
        }
    )


def test_hourly_voter_counts_deduplicate_repeat_checkins(spark, country):
    voters_by_hour = {0: range(3), 1: range(2, 40_000), 5: range(30_000, 60_000)}
    checkins = [
        (0, polling_timestamp(60 * h + 59), "checkin", 1, n)
        for h, voters in voters_by_hour.items()
        for n in voters
    ]
    ignored = [
        (1, polling_timestamp(130), "checkin", 1, None),
        (2, polling_timestamp(130), "enroll", 1, 5),
    ]
    estimated = estimates.approx_checkin_voters(
        spark, country(desk_requests=checkins * 2 + ignored)
    )

    actual = defaultdict(list)
    for _, start, hourly_count, cumulative_count in rows(estimated):
        actual["start"].append((start.hour, start.minute))
        actual["in hour"].append(hourly_count)
        actual["so far"].append(cumulative_count)
    assert actual["start"] == [(6, 0), (7, 0), (11, 0)]
    assert actual["in hour"] == pytest.approx([3, 39_998, 30_000], rel=0.05)
    assert actual["so far"] == pytest.approx([3, 40_000, 60_000], rel=0.05)


def test_projection_applies_uniform_swing_to_uncounted_districts(spark, country):
    amber_votes = {
        (1, 1): 20,
        (1, 2): 60,
        (1, 3): 35,
        (1, 4): 95,
        (2, 1): 30,
        (2, 2): 70,
    }
    votes = [
        v
        for key, n in amber_votes.items()
        for v in make_votes("second", *key, {1: n, 2: 100 - n})
    ]
    projected = estimates.project_uncounted_districts(spark, country(votes=votes), 2)
    shares = {
        (district, party): share for _, district, party, _, share in rows(projected)
    }
    assert shares == pytest.approx({(3, 1): 45, (3, 2): 55, (4, 1): 100, (4, 2): 0})


def test_projection_uses_previous_result_before_any_district_reports(spark, country):
    input_dir = country(votes=make_votes("second", 1, 1, {1: 3, None: 1}))
    projected = estimates.project_uncounted_districts(spark, input_dir, 2)
    assert rows(projected) == [(2, 1, 1, 75.0, 75.0), (2, 1, 2, 0.0, 0.0)]
