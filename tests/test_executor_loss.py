"""Jobs give the same result when shuffle output and cached rows vanish between their steps."""

from functools import partialmethod

import pytest

from seatwright import Store
from seatwright.operators import ballots, hot_keys
from seatwright.plans import intake, intake_sql
from seatwright.sources.store import Update
from tests.comparing import assert_matches_sql, rows


@pytest.fixture(autouse=True)
def losses(spark, monkeypatch):
    """Makes the only executor lose all that it holds before each table is written."""
    context = spark.sparkContext._jsc
    environment, lost_before = context.sc().env(), []

    def write_after_a_loss(update, write, name, table):
        environment.mapOutputTracker().removeOutputsOnExecutor(environment.executorId())
        for cached in list(context.getPersistentRDDs()):
            environment.blockManager().master().removeRdd(cached, True)
        lost_before.append(name)
        write(update, name, table)
        update.table(name)

    for write in (Update.append, Update.replace):
        monkeypatch.setattr(
            Update, write.__name__, partialmethod(write_after_a_loss, write)
        )
    return lost_before


def test_votes_and_spent_tokens_agree_when_each_is_recomputed(
    spark, awkward_dir, store_dir, losses, monkeypatch
):
    monkeypatch.setattr(hot_keys, "MIN_PIECE_ROWS", 1)
    cast = intake.cast_votes(spark, awkward_dir, store_dir)
    assert len(losses) == 3
    assert_matches_sql(cast, awkward_dir, intake_sql.CAST_VOTES_SQL)

    store = Store(spark, store_dir)
    spent, refused, box = store.tables(
        "spent_tokens", "refused_submissions", "ballot_box"
    )
    verdicts = spent.selectExpr(
        "submission_id", "election_id", "district_id", "'accepted' status"
    )
    verdicts = verdicts.union(refused.drop("ts"))
    assert_matches_sql(verdicts, awkward_dir, intake_sql.VALIDATE_SUBMISSIONS_SQL)
    for *_, tokens, first, second in rows(
        ballots.compute_ballot_box_totals(spent, box)
    ):
        assert tokens == first == second


def test_random_tokens_are_not_drawn_a_second_time(
    spark, awkward_dir, store_dir, losses
):
    issued = intake.issue_tokens(spark, awkward_dir, store_dir)
    assert len(losses) == 3
    before, after = (
        Store(spark, folder).table("tokens") for folder in (awkward_dir, store_dir)
    )
    assert rows(after, "token") == sorted(rows(before, "token") + rows(issued, "token"))
