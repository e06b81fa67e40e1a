"""Tests for running reports, jobs and streams from the CLI."""

import pyarrow.parquet as pq
import pytest

from seatwright import Store, cli
from tests.comparing import rows
from tests.country import make_arrow_table, make_votes


def run_cli(spark, *args):
    cli.run(spark, cli.build_parser().parse_args(list(map(str, args))))


def test_report_accepts_filter_and_rule_options(spark, country, tmp_path):
    input_dir = country(
        votes=[v for e in (1, 2) for v in make_votes("second", e, 1, {1: 93, 2: 7})]
    )
    options = ["--election-id", 2, "--threshold-percent", 10, "--exact-divisor"]
    run_cli(spark, "party_seats", input_dir, *options, "--output", tmp_path / "seats")
    output_table = pq.read_table(tmp_path / "seats")
    assert rows(output_table, "election_id", "party_id", "seats") == [(2, 1, 5)]


def test_job_writes_to_store_and_prints_result(spark, country, store_dir, capsys):
    input_dir = country(votes=make_votes("first", 1, 1, {11: 2}))
    run_cli(spark, "refresh_tallies", input_dir, "--store-dir", store_dir)
    assert "first_valid" in capsys.readouterr().out
    assert Store(spark, store_dir).has("first_valid")


def test_job_requires_store_dir(capsys):
    with pytest.raises(SystemExit):
        cli.main(["cast_votes", "data"])
    assert "required: --store-dir" in capsys.readouterr().err


def test_stream_processes_available_inbox_files(spark, country, tmp_path, store_dir):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    pq.write_table(
        make_arrow_table("votes", make_votes("first", 1, 1, {11: 2})),
        inbox / "a.parquet",
    )
    run_cli(spark, "stream_vote_tally", country(), inbox, store_dir)
    assert rows(Store(spark, store_dir).table("streamed_count"), "votes") == [(2,)]
