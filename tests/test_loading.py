"""Tests for CSV file ingestion. All people and results are synthetic."""

import gzip
from functools import partial

import pytest

from seatwright import Store
from seatwright.plans import (
    counting,
    filings,
    filings_sql,
    maintenance,
    parliament,
    sheets,
    workflows,
)
from seatwright.sources.csv_files import (
    DISTRICT_FILE_FORMAT,
    RESULT_FILE_FORMAT,
    read_csv_files,
)
from tests.comparing import assert_matches_sql, rows
from tests.country import voter
from tests.stopping import stopped

CANDIDATE_HEADER = "last_name,first_name,birth_year,election_date,district_id,party_name,state_code,list_position"
SHEET_HEADER = "district_id,voters,voted,invalid_s1,valid_s1,invalid_s2,valid_s2"
CANDIDATE_TABLES = [
    "parties",
    "candidates",
    "nominations",
    "candidacies",
    "party_lists",
]
CANDIDATE_TABLES += ["list_positions"]


def write_input_file(path, *lines, newline="\n"):
    path.parent.mkdir(parents=True, exist_ok=True)
    content = "".join(line + newline for line in lines).encode()
    path.write_bytes(gzip.compress(content) if path.suffix == ".gz" else content)
    return str(path)


def test_reads_files_with_mixed_delimiters_column_order_and_compression(
    spark, tmp_path
):
    header = "district_number,district_name,state_name"
    write_input_file(tmp_path / "a [1] 100%.csv", header, '1," A, ""B""\nC ",N')
    write_input_file(
        tmp_path / "b.csv.gz",
        '"State_Name";note;district_name;district_number',
        "S;x;D;2",
    )
    write_input_file(
        tmp_path / "deep" / "c.csv",
        "\N{BYTE ORDER MARK}" + header,
        "3,Ä,N",
        newline="\r\n",
    )
    write_input_file(tmp_path / "short.csv", header, "4,E")
    write_input_file(tmp_path / "empty.csv")
    parsed_df = read_csv_files(spark, str(tmp_path), DISTRICT_FILE_FORMAT)
    assert rows(parsed_df, *header.split(","), "unparsed_line") == [
        ("1", ' A, "B"\nC ', "N", None),
        ("2", "D", "S", None),
        ("3", "Ä", "N", None),
        ("4", "E", None, "4,E"),
    ]


def test_large_file_is_split_across_tasks(spark, settings, tmp_path):
    lines = [f'{number},"A, ""B""",N' for number in range(1000)]
    csv_path = write_input_file(
        tmp_path / "districts.csv", "district_number,district_name,state_name", *lines
    )
    settings("spark.sql.files.maxPartitionBytes", 4096)
    parsed_df = read_csv_files(spark, csv_path, DISTRICT_FILE_FORMAT)
    assert len(parsed_df.inputFiles()) > 3
    assert (
        rows(parsed_df, "district_name", "unparsed_line") == [('A, "B"', None)] * 1000
    )


@pytest.mark.parametrize("newline", ["\n", "\r\n"])
def test_stray_quote_among_multiline_records_invalidates_only_its_line(
    spark, settings, tmp_path, newline
):
    names = [f"plain {n}" if n % 7 else f'two,\r\n\n"{n}" lines\n' for n in range(300)]
    lines = [
        f'{n},"{name.replace(chr(34), 2 * chr(34))}",N' for n, name in enumerate(names)
    ]
    # Deliberately malformed lines.
    malformed_lines = ['1000,"open,N', '1001,B,"N', '1002,"a"b,N']
    all_lines = [
        malformed_lines[0],
        *lines[:150],
        malformed_lines[1],
        *lines[150:],
        malformed_lines[2],
    ]
    header = "district_number,district_name,state_name"
    csv_path = write_input_file(
        tmp_path / "districts.csv", header, *all_lines, newline=newline
    )
    settings("spark.sql.files.maxPartitionBytes", 500)
    parsed_df = read_csv_files(spark, csv_path, DISTRICT_FILE_FORMAT)
    assert rows(parsed_df.filter("unparsed_line IS NULL"), "district_name") == sorted(
        zip(names)
    )
    assert rows(parsed_df.filter("unparsed_line IS NOT NULL"), "unparsed_line") == list(
        zip(malformed_lines)
    )


def test_bulk_load_keeps_valid_lines_and_adjusts_voter_roll(
    spark, country, tmp_path, store_dir
):
    source_dir = country(
        voters=[voter(voter_id, last_voted=1) for voter_id in range(5)]
    )
    # The first data line of each file type is deliberately malformed.
    header = "district_number,district_name,state_name"
    districts_path = write_input_file(
        tmp_path / "districts.csv", header, '2,B,"North', "1,A,North"
    )
    candidate_lines = [
        '"Open,Ola,1990,2002-09-01,1,,,',
        "Newman,Nia,1990,2002-09-01,1,Teal,,",
    ]
    candidates_path = write_input_file(
        tmp_path / "candidates.csv", CANDIDATE_HEADER, *candidate_lines
    )
    results_dir = tmp_path / "results"
    header = f"{SHEET_HEADER},teal_s1"
    write_input_file(
        results_dir / "election_id=1" / "a.csv",
        header,
        '1,,,,,,,"4',
        *["1,1,,,,,,1"] * 5,
    )
    write_input_file(results_dir / "election_id=2" / "a.csv", header, "1,4,,1,,1,,2")

    job = partial(
        workflows.build_store_from_files,
        spark,
        source_dir,
        districts_path,
        candidates_path,
        results_dir,
    )
    with stopped(after_publishing=True):
        job(store_dir)
    assert rows(job(store_dir)) == [
        (1, 1, 2, 5, 5, 5, 5, 0, 0, 0, 100.0),
        (2, 1, 3, 1, 4, 4, 2, 1, 0, 1, 75.0),
        (3, 1, 2, 0, 0, 4, 0, 0, 0, 0, None),
    ]
    store = Store(spark, store_dir)
    for kind in ("districts", "candidate_lines", "sheets"):
        assert rows(store.table(f"rejected_{kind}"), "reason") == [("malformed_line",)]
    assert all(
        "/election_id=" in path for path in store.table("first_votes").inputFiles()
    )


def test_result_sheets_between_two_stray_quotes_are_preserved(spark, tmp_path):
    # Deliberately malformed lines around a valid one.
    lines = ['1,,,,,,"4', "2,,,,,,5", '3,,,,,,6"', '4,,,,,,"7\n"']
    csv_path = write_input_file(tmp_path / "a.csv", SHEET_HEADER, *lines)
    parsed_df = read_csv_files(spark, csv_path, RESULT_FILE_FORMAT).filter(
        "unparsed_line IS NULL"
    )
    assert rows(parsed_df, "district_id", "valid_s2") == [
        (2, "5"),
        (3, '6"'),
        (4, "7\n"),
    ]


def test_missing_required_column_raises(spark, tmp_path):
    csv_path = write_input_file(
        tmp_path / "districts.csv", "district_number,district_name", "1,A"
    )
    with pytest.raises(ValueError, match="state_name"):
        read_csv_files(spark, csv_path, DISTRICT_FILE_FORMAT)


def test_empty_input_directory_does_not_overwrite_votes(
    spark, country, tmp_path, store_dir
):
    with pytest.raises(FileNotFoundError):
        sheets.load_result_sheets(spark, country(), str(tmp_path), store_dir)
    assert not Store(spark, store_dir).has("first_votes")


def test_loading_districts_quarantines_invalid_lines_and_resets_store(
    spark, country, tmp_path, store_dir
):
    source_dir = country()
    counting.refresh_tallies(spark, source_dir, store_dir)
    lines = [
        "1,A,North",
        "1,A,North",
        "2,B,north",
        "x,C,South",
        "4,D,South",
        "4,E,South",
    ]
    csv_path = write_input_file(
        tmp_path / "districts.csv", "district_number,district_name,state_name", *lines
    )

    assert rows(filings.load_district_file(spark, csv_path, store_dir, source_dir)) == [
        (1, "A", 1, "NO", 5)
    ]
    store = Store(spark, store_dir)
    assert rows(store.table("rejected_districts"), "district_name", "reason") == [
        ("B", "unknown_state"),
        ("C", "bad_number"),
        ("D", "conflict"),
        ("E", "conflict"),
    ]
    assert rows(store.table("parties"), "party_id") == [(0,)]
    assert rows(store.table("candidates"), "candidate_id") == [(0,)]
    assert store.table("nominations").isEmpty() and not store.has("first_valid")


def test_loading_candidates_reuses_ids_and_is_idempotent(
    spark, country, tmp_path, store_dir
):
    source_dir = country()
    landing_dir = tmp_path / "inbox"
    write_input_file(
        landing_dir / "a.csv",
        CANDIDATE_HEADER,
        "Last11,First11, 1970,2003-09-01,,Amber,SO,1",
        "Newman,Nia,1990,2003-09-01,3,Teal,SO,02",
        "Newman,Nia,199O,2003-09-01,3,Teal,SO,2",
        "Newman,Nia,1990,2003-09-01,three,Teal,SO,2",
    )
    write_input_file(
        landing_dir / "b.csv",
        CANDIDATE_HEADER.replace(",", ";"),
        "Newman;Nia;1990;2002-09-01;4;;;",
    )

    loaded_df = filings.load_candidate_files(
        spark, source_dir, str(landing_dir), store_dir
    )
    flags = rows(
        loaded_df, "party_name", "list_position", "is_new_candidate", "is_new_party"
    )
    assert flags == [
        (None, None, True, False),
        ("Amber", 1, False, False),
        ("Teal", 2, True, True),
    ]
    (existing_id,), (new_id,), (reused_id,) = rows(loaded_df, "candidate_id")
    assert existing_id == 11 and new_id == reused_id > 42

    store = Store(spark, store_dir)
    reasons = rows(store.table("rejected_candidate_lines"), "reason")
    assert reasons == [("bad_birth_year",), ("malformed_line",)]
    table_rows = list(map(rows, store.tables(*CANDIDATE_TABLES)))
    assert list(map(len, table_rows)) == [3 + 1, 8 + 1, 24 + 3, 24 + 2, 6 + 2, 24 + 2]

    reloaded_df = filings.load_candidate_files(
        spark, source_dir, str(landing_dir), store_dir
    )
    assert reloaded_df.filter("is_new_candidate OR is_new_party").isEmpty()
    assert list(map(rows, store.refresh().tables(*CANDIDATE_TABLES))) == table_rows


@pytest.mark.parametrize(
    ("job", "table", "id_column", "sql"),
    [
        (
            filings.merge_parties,
            "parties",
            "party_id",
            filings_sql.MERGED_PARTY_NAMES_SQL,
        ),
        (
            filings.merge_candidates,
            "candidates",
            "candidate_id",
            filings_sql.FILED_PERSONS_SQL,
        ),
        (
            filings.load_party_lists,
            "party_lists",
            "list_id",
            filings_sql.FILED_LISTS_SQL,
        ),
    ],
    ids=["parties", "candidates", "party_lists"],
)
def test_merge_matches_sql_and_is_idempotent(
    spark, data_dir, store_dir, job, table, id_column, sql
):
    merged_df = job(spark, data_dir, store_dir)
    assert_matches_sql(merged_df.drop(id_column), data_dir, sql)
    stored_df = Store(spark, store_dir).table(table)
    assert set(rows(merged_df, id_column)) - {(None,)} <= set(
        rows(stored_df, id_column)
    )

    assert rows(job(spark, data_dir, store_dir), id_column) == rows(
        merged_df, id_column
    )
    assert rows(Store(spark, store_dir).table(table)) == rows(stored_df)


def test_merge_preserves_existing_ids_and_assigns_unique_new_ids(spark, data_dir):
    parties_df, nominations_df = Store(spark, data_dir).tables("parties", "nominations")
    merged_parties_df = filings.merge_parties(spark, data_dir)
    merged_candidates_df = filings.merge_candidates(spark, data_dir)
    new_candidates_df = merged_candidates_df.filter("stored_id IS NULL")
    party_lists_df = filings.load_party_lists(spark, data_dir)

    columns = ["party_id", "party_name"]
    assert rows(merged_parties_df.filter("NOT is_new"), *columns) == rows(
        parties_df, *columns
    )
    assert merged_candidates_df.filter("candidate_id <> stored_id").isEmpty()
    assert party_lists_df.filter("(status = 'loaded') = (list_id IS NULL)").isEmpty()
    for new_ids, existing_ids in [
        (
            rows(merged_parties_df.filter("is_new"), "party_id"),
            rows(parties_df, "party_id"),
        ),
        (rows(new_candidates_df, "candidate_id"), rows(nominations_df, "candidate_id")),
        (rows(party_lists_df.filter("status = 'loaded'"), "list_id"), [(0,)]),
    ]:
        assert len(set(new_ids)) == len(new_ids) and min(new_ids) > max(existing_ids)


def test_loading_results_overwrites_votes(spark, country, tmp_path, store_dir):
    source_dir = country()
    landing_dir = tmp_path / "inbox"
    first_election_lines = [
        "1,9,4,1,3,0,4,3,4",
        "1,9,2,,2,0,2,2,two",
        "77,9,1,0,1,0,1,1,1",
        "2,9",
    ]
    write_input_file(
        landing_dir / "election_id=1" / "a.csv",
        f"{SHEET_HEADER},amber_s1,amber_s2",
        *first_election_lines,
    )
    write_input_file(
        landing_dir / "election_id=2" / "a.csv",
        f"{SHEET_HEADER},teal_s2",
        "3,9,1,0,0,0,1,1",
    )
    expected = [
        (1, 1, "first", 0, True, 1),
        (1, 1, "first", 11, False, 5),
        (1, 1, "second", 1, False, 4),
        (2, 3, "second", 0, False, 1),
    ]
    with stopped(after_publishing=True):
        sheets.load_result_sheets(spark, source_dir, str(landing_dir), store_dir)
    assert (
        rows(sheets.load_result_sheets(spark, source_dir, str(landing_dir), store_dir))
        == expected
    )

    store = Store(spark, store_dir)
    assert [
        votes_df.count() for votes_df in store.tables("first_votes", "second_votes")
    ] == [6, 5]
    assert rows(store.table("first_valid")) == [(1, 1, 11, 5)]
    reasons = rows(store.table("rejected_sheets"), "reason")
    assert reasons == [("malformed_line",), ("unknown_district",)]
    assert rows(store.table("rejected_cells"), "column_name", "cell") == [
        ("amber_s2", "two")
    ]
    assert set(rows(store.table("vote_violations"), "violations")) == {(0,)}

    single_district_df = sheets.load_result_sheets(
        spark, source_dir, str(landing_dir), store_dir, district_id=3
    )
    assert rows(single_district_df) == expected[3:]


def test_builds_parliament_from_german_files_end_to_end(spark, tmp_path, store_dir):
    districts_path = write_input_file(
        tmp_path / "districts.csv",
        "Wahlkreisnummer,Wahlkreisname,Bundesland",
        "54,Nord – Süd,Bremen",
    )
    candidates_path = write_input_file(
        tmp_path / "candidates.csv",
        "Wahltermin;Nachname;Vorname;Jahrgang;Beruf;Wahlkreis;Partei;Bundesland;Listenplatz",
        "2013-09-22;Älter;Anke;1960;;54;DIE BUNTEN;HB;1",
        "2013-09-22;Bauer;Bert;1970;;;DIE BUNTEN;HB;2",
        "2013-09-22;Frei;Fritz;1980;;54;;;",
    )
    write_input_file(
        tmp_path / "results" / "election_id=2" / "results.csv",
        "WahlkreisNr,Voters,VotersPrev,Voted,Invalid_S1,Invalid_S2,Valid_S1,Valid_S2,"
        "DIE BUNTEN_S1,DIE BUNTEN_S1Prev,DIE BUNTEN_S2,Übrige_S1,Übrige_S2",
        "54,120,110,100,1,10,99,90,60,55,90,39,",
    )
    filings.load_district_file(spark, districts_path, store_dir)
    filings.load_candidate_files(spark, store_dir, candidates_path, store_dir)
    sheets.load_result_sheets(spark, store_dir, str(tmp_path / "results"), store_dir)

    assert rows(counting.first_vote_tally(spark, store_dir), "votes") == [(39,), (60,)]
    members_df = parliament.member_directory(spark, store_dir)
    assert rows(
        members_df, "last_name", "party_name", "state_name", "district_name"
    ) == [
        ("Bauer", "DIE BUNTEN", "Bremen", None),
        ("Älter", "DIE BUNTEN", "Bremen", "Nord – Süd"),
    ]
    assert (
        maintenance.check_constraints(spark, store_dir)
        .filter("violations > 0")
        .isEmpty()
    )
