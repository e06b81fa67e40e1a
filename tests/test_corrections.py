"""Tests for correcting and exporting results. All parties and vote counts are synthetic."""

import csv

import pytest

from seatwright import Store
from seatwright.plans import counting, sheets
from seatwright.sources.result_files import read_result_files
from tests.comparing import rows
from tests.country import make_votes
from tests.measuring import recorded_tasks
from tests.stopping import stopped
from tests.test_loading import SHEET_HEADER, write_input_file

ELECTION_DISTRICT_PAIRS = [
    (None, 1),
    (1, None),
    (1, 1),
    (1, 2),
    (2, 1),
    (2, 77),
    (3, 1),
]


@pytest.mark.parametrize(
    "prepare", [counting.refresh_tallies, counting.archive_past_elections]
)
def test_correction_replaces_only_matching_election_districts(
    spark, country, tmp_path, store_dir, prepare
):
    votes = [
        vote
        for key in ELECTION_DISTRICT_PAIRS
        for vote in make_votes("second", *key, {2: 5})
    ]
    input_dir = country(votes=votes, result_sheets=[(1, 1, 1, "5"), (2, 1, 2, "5")])
    prepare(spark, input_dir, store_dir)
    header = f"{SHEET_HEADER},amber_s2"
    write_input_file(
        tmp_path / "a" / "election_id=1" / "a.csv", header, "1,8,,,,,,7", "77,8,,,,,,7"
    )
    write_input_file(tmp_path / "b" / "election_id=2" / "a.csv", header, "1,0,,,,,,0")

    changes = sheets.replace_district_results(
        spark, input_dir, str(tmp_path / "a"), store_dir
    )
    columns = "election_id", "district_id", "choice_id", "votes_before", "votes_after"
    assert rows(changes.filter("is_replaced"), *columns) == [
        (1, 1, 1, 0, 7),
        (1, 1, 2, 5, 0),
    ]
    assert rows(changes.filter("NOT is_replaced"), *columns[3:]) == [(5, 5)] * 6

    def list_latest_election_files():
        votes_df = Store(spark, store_dir).table("second_votes")
        return [file for file in votes_df.inputFiles() if "/election_id=3/" in file]

    files_before = list_latest_election_files()
    with stopped(after_publishing=True):
        sheets.load_result_sheets(spark, input_dir, str(tmp_path / "b"), store_dir)
    sheets.replace_district_results(spark, input_dir, str(tmp_path / "a"), store_dir)
    assert list_latest_election_files() == files_before != []

    store = Store(spark, store_dir)
    expected = [
        (*p, 1, 7) if p == (1, 1) else (*p, 2, 5)
        for p in ELECTION_DISTRICT_PAIRS
        if p != (2, 1)
    ]
    assert rows(store.table("second_valid")) == expected
    assert rows(counting.refresh_tallies(spark, store_dir).drop("tally")) == expected
    stored_sheets = rows(
        store.table("result_sheets"), "election_id", "district_id", "voters"
    )
    assert stored_sheets == [(1, 1, "8"), (1, 2, "5"), (2, 1, "0")]


@pytest.mark.parametrize(
    "prepare", [counting.write_vote_store, counting.archive_past_elections]
)
def test_sort_parallelism_scales_with_vote_count(
    spark, country, settings, monkeypatch, tmp_path, store_dir, prepare
):
    monkeypatch.setattr("seatwright.sources.votes.VOTES_PER_TASK", 1000, raising=False)
    settings("spark.sql.shuffle.partitions", 2)
    settings("spark.sql.files.openCostInBytes", 0)
    votes = make_votes("second", 1, 2, {2: 5}) + make_votes("second", 2, 2, {2: 20_000})
    input_dir = country(
        votes=[(vote_id, *vote[1:]) for vote_id, vote in enumerate(votes)]
    )
    write_input_file(
        tmp_path / "a" / "election_id=2" / "a.csv",
        f"{SHEET_HEADER},amber_s2",
        "1,,,,,,,9",
    )
    with recorded_tasks(spark) as tasks:
        prepare(spark, input_dir, store_dir)
        changes = sheets.replace_district_results(
            spark, input_dir, str(tmp_path / "a"), store_dir
        )
    assert rows(changes, "votes_before", "votes_after") == [
        (0, 9),
        (5, 5),
        (20_000, 20_000),
    ]
    assert max(task.rows_written for task in tasks) < 2000


def test_expansion_parallelism_scales_with_vote_count(
    spark, country, settings, monkeypatch, tmp_path
):
    monkeypatch.setattr(
        "seatwright.sources.votes.VOTES_PER_TASK", 20_000, raising=False
    )
    settings("spark.sql.shuffle.partitions", 2)
    write_input_file(
        tmp_path / "election_id=2" / "a.csv",
        f"{SHEET_HEADER},amber_s2",
        "1,,,,,,,200000",
    )
    with recorded_tasks(spark) as tasks:
        changes = sheets.replace_district_results(spark, country(), str(tmp_path))
    assert rows(changes, "votes_before", "votes_after") == [(0, 200_000)]
    assert max(task.rows_written for task in tasks) <= 30_000


def test_exported_files_reload_with_edge_case_party_names(spark, country, tmp_path):
    names = ['Grüne, "ÖKO"; Süd', "dr. `no`", "Valid"]
    parties = [(party_id, name) for party_id, name in enumerate(names, start=1)]
    votes = make_votes("second", 1, 1, {1: 4, 2: 3, 3: 2}) + make_votes(
        "first", 2, 1, {11: 6}
    )
    votes += make_votes("second", 2, 1, {1: 1}) + make_votes(
        "second", 2, 1, {2: 9}, True
    )
    export_dir = str(tmp_path / "results")
    cells = sheets.export_result_files(
        spark, country(parties=parties, votes=votes), export_dir
    )
    nonzero_cells = cells.filter("election_id = 2 AND total + previous_total > 0")
    assert rows(nonzero_cells, "column_name", "total", "previous_total") == [
        ("dr. `no`_s2", 0, 3),
        ('grüne, "öko"; süd_s1', 6, 0),
        ('grüne, "öko"; süd_s2', 1, 4),
        ("invalid_s2", 9, 0),
        ("others_s2", 0, 2),
        ("valid_s1", 6, 0),
        ("valid_s2", 1, 9),
        ("voted", 10, 9),
    ]
    (file,) = tmp_path.glob("results/*/election_id=1/*.csv")
    csv_rows = list(csv.DictReader(file.read_text("utf-8").splitlines()))
    assert [
        (row["district_id"], row["voted"], row["voted_prev"]) for row in csv_rows[:2]
    ] == [
        ("1", "9", ""),
        ("2", "0", ""),
    ]
    assert rows(
        sheets.load_result_sheets(spark, country(parties=parties), export_dir)
    ) == [
        (1, 1, "second", 1, False, 4),
        (1, 1, "second", 2, False, 3),
        (2, 1, "first", 11, False, 6),
        (2, 1, "second", 0, True, 9),
        (2, 1, "second", 1, False, 1),
    ]


def test_export_atomically_replaces_one_or_all_elections(
    spark, country, tmp_path, store_dir
):
    def read_published_rows():
        results_df = read_result_files(spark, export_dir).filter("district_id = 1")
        return rows(results_df, "election_id", "voted")

    export_dir = str(tmp_path / "results")
    old_input_dir = country(
        votes=[vote for e in (1, 2, 3) for vote in make_votes("first", e, 1, {11: e})]
    )
    new_input_dir = country(votes=make_votes("first", 2, 1, {11: 9}))
    counting.archive_past_elections(spark, old_input_dir, store_dir)
    sheets.export_result_files(spark, store_dir, export_dir)
    with stopped():
        sheets.export_result_files(spark, new_input_dir, export_dir)
    assert read_published_rows() == [(1, "1"), (2, "2"), (3, "3")]
    sheets.export_result_files(spark, new_input_dir, export_dir, election_id=2)
    assert read_published_rows() == [(1, "1"), (2, "9"), (3, "3")]
    sheets.export_result_files(spark, new_input_dir, export_dir)
    assert read_published_rows() == [(2, "9")]
    assert rows(sheets.export_result_files(spark, country(), export_dir)) == []
