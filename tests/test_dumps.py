"""Exporting and importing a store as tab-separated dumps."""

from pathlib import Path

import pytest

from seatwright import Store
from seatwright.plans import intake, migration, parliament
from seatwright.plans.migration import DUMPED_TABLES
from seatwright.sources.dumps import resolve_dump_path
from seatwright.sources.normalized import NORMALIZED_SCHEMAS
from tests.comparing import assert_tables_equal, rows
from tests.country import polling_timestamp
from tests.measuring import recorded_tasks


def write_input_dumps(dump_dir, **texts):
    dump_dir.mkdir()
    for name in {*DUMPED_TABLES, *texts}:
        (dump_dir / f"{name}.tsv").write_text(texts.get(name, ""))
    return str(dump_dir)


def test_export_import_round_trip_preserves_values(spark, awkward_dir, store_dir):
    migration.import_table_dumps(spark, awkward_dir, store_dir)
    for name in DUMPED_TABLES:
        assert_tables_equal(
            Store(spark, store_dir).table(name), Store(spark, awkward_dir).table(name)
        )


def test_export_uses_copy_text_format(spark, country, tmp_path):
    input_dir = country(parties=[(1, "a\tb\\N\r\n", True, None), (2, "", False, 3)])
    migration.export_dumps(spark, input_dir, str(tmp_path))
    text = "".join(file.read_text() for file in tmp_path.glob("parties.tsv/part-*"))
    assert text == "1\ta\\tb\\\\N\\r\\n\tt\t\\N\n2\t\tf\t3\n"


def test_import_unescapes_control_characters(spark, tmp_path, store_dir):
    dump_dir = write_input_dumps(
        tmp_path / "dumps", districts="1\t" + r"\b\f\v \\b \n\b" + "\t1"
    )
    migration.import_dumps(spark, dump_dir, store_dir)
    assert rows(Store(spark, store_dir).table("districts")) == [
        (1, "\b\f\v \\b \n\b", 1)
    ]


def test_migration_includes_cast_ballots(spark, country, tmp_path, store_dir):
    # The token is synthetic test data.
    input_dir = country(
        tokens=[("a", 1, 1)],
        submissions=[(1, polling_timestamp(0), "a", 11, 2, False, False)],
    )
    intake.cast_votes(spark, input_dir, store_dir)
    migration.import_table_dumps(spark, store_dir, str(tmp_path / "moved"))
    migrated_votes = Store(spark, tmp_path / "moved").table("votes")
    choices = rows(migrated_votes, "kind", "candidate_id", "party_id")
    assert choices == [("first", 11, None), ("second", None, 2)]


def test_malformed_lines_fail_import_unless_quarantined(spark, tmp_path, store_dir):
    # Synthetic, deliberately malformed lines.
    bad_elections = [
        "2",
        "3\t2003-09-01\tx",
        "x\t2004-09-01",
        "5\t2005",
        "6\t\\N",
        "7\t2007-02-30",
    ]
    bad_parties = ["1\tAmber\ttrue\t1", "2\tBlue\tt\t", "3\tCyan\tt\t3000000000"]
    dump_dir = write_input_dumps(
        tmp_path / "dumps",
        elections="\n".join(["1\t2001-09-01", *bad_elections]),
        parties="\n".join(bad_parties),
    )
    with pytest.raises(Exception, match="does not fit"):
        migration.import_dumps(spark, dump_dir, store_dir)
    assert not Store(spark, store_dir).has("votes")

    migration.import_dumps(spark, dump_dir, store_dir, quarantine=True)
    store = Store(spark, store_dir)
    assert rows(store.table("elections"), "election_id") == [(1,)]
    rejected = rows(store.table("rejected_dump_lines"), "line")
    assert rejected == sorted((line,) for line in bad_elections + bad_parties)


def test_normalized_import_produces_store_readable_by_reports(
    spark, tmp_path, store_dir
):
    # The people and votes are synthetic test data.
    texts = {
        "elections": "1\t2009-09-27",
        "states": "5\tBremen",
        "districts": "54\tNord\t5",
        "voters": "1\tVera\tWahl\t1980-01-01\t1 Test Lane\tf\t54\t1\t\\N\t1",
        "parties": "7\tSPD\t\\N\n8\tDIE BUNTEN\tf",
        "candidates": "1\tAnke\tAlt\t1960\n2\tBert\tBauer\t1970",
        "candidacies": "1\t1\t54\t7",
        "party_lists": "3\t7\t1\t5",
        "list_positions": "3\t1\t1\n3\t2\t2",
        "first_votes": "1\tf\t1\t54\t1\n2\tt\t\\N\t54\t1",
        "second_votes": "1\tf\t7\t54\t1\n2\tf\t8\t54\t1",
    }
    texts["list_positions"] += "\n3\t9\t3\n4\t1\t1"
    dump_dir = write_input_dumps(tmp_path / "dumps", **texts)
    totals = migration.import_normalized_dumps(spark, dump_dir, store_dir, bare=True)
    expected = sorted((name, len(text.splitlines())) for name, text in texts.items())
    assert rows(totals, "table_name", "row_count") == expected
    unresolved = Store(spark, store_dir).table("unresolved_nominations")
    assert rows(unresolved, "reason") == [("unknown_candidate",), ("unknown_list",)]
    members = rows(
        parliament.member_directory(spark, store_dir), "last_name", "seat_type"
    )
    assert members == [("Alt", "direct"), ("Bauer", "list")]
    assert rows(parliament.national_vote_shares(spark, store_dir)) == [
        (1, 7, "SPD", 3, 1, 50.0)
    ]


def write_normalized_dumps(dump_dir, **texts):
    return write_input_dumps(dump_dir, **dict.fromkeys(NORMALIZED_SCHEMAS, "") | texts)


def test_vote_dumps_are_scanned_once(spark, tmp_path, store_dir):
    # The votes are synthetic test data.
    rows_per_dump = 5000
    text = "\n".join(
        f"{vote_id}\tf\t{vote_id % 7}\t{vote_id % 11}\t1"
        for vote_id in range(rows_per_dump)
    )
    dump_dir = write_normalized_dumps(
        tmp_path / "dumps", first_votes=text, second_votes=text
    )
    with recorded_tasks(spark) as tasks:
        totals = migration.import_normalized_dumps(spark, dump_dir, store_dir)
    assert (
        sum(task.rows_read - task.rows_shuffled for task in tasks)
        < 1.1 * 2 * rows_per_dump
    )
    imported = rows(totals.filter("row_count > 0"), "table_name", "row_count")
    assert imported == [("first_votes", rows_per_dump), ("second_votes", rows_per_dump)]


def test_null_and_duplicate_votes_import_unchanged_and_survive_failed_import(
    spark, tmp_path, store_dir
):
    # Synthetic votes with nulls, a duplicate ID and a deliberately malformed line.
    lines = ["1\tf\t2\t3\t4", "1\tf\t2\t3\t4", "1\tt\t9\t9\t9", "\\N\tt\t\\N\t\\N\t\\N"]
    dump_dir = write_normalized_dumps(tmp_path / "dumps", first_votes="\n".join(lines))
    cached_rdds_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    migration.import_normalized_dumps(spark, dump_dir, store_dir)
    Path(dump_dir, "second_votes.tsv").write_text("1\tmaybe\t2\t3\t4")
    with pytest.raises(Exception, match="does not fit"):
        migration.import_normalized_dumps(spark, dump_dir, store_dir)
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_rdds_before

    first_votes, second_votes = Store(spark, store_dir).tables(
        "first_votes", "second_votes"
    )
    assert rows(
        first_votes, "vote_id", "is_invalid", "choice_id", "district_id", "election_id"
    ) == [
        (None, True, None, None, None),
        (1, False, 2, 3, 4),
        (1, False, 2, 3, 4),
        (1, True, 9, 9, 9),
    ]
    assert rows(second_votes) == []


def test_database_dump_is_split_into_importable_table_dumps(
    spark, settings, tmp_path, store_dir
):
    lines = {name: [] for name in DUMPED_TABLES}
    lines["districts"] = [
        f"{district_id}\tNö {district_id}\t1" for district_id in range(100, 400)
    ]
    lines["notes"] = ["COPY votes (a) FROM stdin;", "", "\\. ", "-- Data for x"]
    dump_file = tmp_path / "all.sql"
    dump_dir = str(tmp_path / "dumps")
    dump_file.write_text("COPY districts (a) FROM stdin;\nearlier\n\\.\n")
    migration.split_database_dump(spark, str(dump_file), dump_dir)

    sections = (
        [f"COPY {name} (a, b) FROM stdin;", *lines[name], "\\.", ""] for name in lines
    )
    dump_file.write_text(
        "".join(f"{line}\n" for section in sections for line in section)
    )
    settings("spark.sql.files.maxPartitionBytes", 500)
    summary = migration.split_database_dump(spark, str(dump_file), dump_dir)
    assert rows(summary.filter("row_count > 0 OR table_name = 'voters'")) == [
        ("districts", ["a", "b"], 13, 314, 300, 300 * 13),
        ("notes", ["a", "b"], 322, 327, 4, 42),
        ("voters", ["a", "b"], 4, 5, 0, 0),
    ]

    dump_file.write_text("COPY districts (a) FROM stdin;\ncut short\n")
    with pytest.raises(ValueError, match="never closed"):
        migration.split_database_dump(spark, str(dump_file), dump_dir)
    migration.import_dumps(spark, dump_dir, store_dir)
    assert Store(spark, store_dir).table("districts").count() == 300


def test_database_dump_is_scanned_once_for_markers_and_once_for_splitting(
    spark, tmp_path
):
    dump_file, row_count = tmp_path / "all.sql", 5000
    dump_file.write_text("COPY numbers (a) FROM stdin;\n" + "1\n" * row_count + "\\.\n")
    with recorded_tasks(spark) as tasks:
        summary = migration.split_database_dump(spark, str(dump_file))
    assert sum(task.rows_read for task in tasks) < 2.1 * row_count
    assert rows(summary) == [("numbers", ["a"], 1, row_count + 2, row_count, row_count)]


@pytest.mark.parametrize("block_bytes", [16, 10_000])
def test_edge_case_lines_stay_in_their_section_for_any_partition_size(
    spark, settings, tmp_path, block_bytes
):
    # Synthetic input with unmatched, duplicate and lookalike COPY markers.
    header = "COPY odd (a) FROM stdin;"
    data = [header, header, "", "", r"\N", "\\.\r", " \\.", "ü\rü", "1", "1"]
    lines = [
        "\\.",
        header,
        *data,
        "\\.",
        "\\.",
        "outside",
        "COPY none (b) FROM stdin;",
        "\\.",
    ]
    dump_file = tmp_path / "all.sql"
    dump_dir = str(tmp_path / "dumps")
    dump_file.write_bytes("\n".join(lines).encode())
    settings("spark.sql.files.maxPartitionBytes", block_bytes)
    assert rows(migration.split_database_dump(spark, str(dump_file), dump_dir)) == [
        ("none", ["b"], 16, 17, 0, 0),
        ("odd", ["a"], 2, 13, len(data), len("".join(data).encode())),
    ]
    part_files = Path(resolve_dump_path(spark, dump_dir, "odd")).glob("part-*")
    output_text = b"".join(part.read_bytes() for part in part_files).decode()
    assert sorted(output_text.split("\n")[:-1]) == sorted(data)
