"""Tests for multiline CSV record parsing, checked against a sequential reference reader.

All lines are synthetic, and many are deliberately malformed.
"""

import csv
import random

import pytest
from pyspark.sql import functions as F

from seatwright.plans import filings
from seatwright.sources.csv_files import DISTRICT_FILE_FORMAT, read_csv_files
from seatwright.sources.quoting import CsvDialect, find_multiline_records
from tests.comparing import rows
from tests.test_loading import CANDIDATE_HEADER, write_input_file

HEADER = "district_number,district_name,state_name"
LINES = [
    "a",
    "a,b",
    "a,b,c",
    '"',
    '""',
    'a,"',
    '",a',
    '","',
    'a","b',
    'a,"b",c',
    '"a"b',
    'a",b,c',
]


def reference_records(lines: list[str], field_count: int):
    """Yield each multiline record's first and last line index, skipping lines that fail strict parsing."""
    start = 0
    while start < len(lines):
        reader = csv.reader((line + "\n" for line in lines[start:]), strict=True)
        try:
            lines_consumed = reader.line_num if len(next(reader)) == field_count else 1
        except csv.Error:
            lines_consumed = 1
        if lines_consumed > 1:
            yield start, start + lines_consumed - 1
        start += lines_consumed


@pytest.mark.parametrize("fields", [1, 3])
def test_multiline_records_match_reference_across_block_boundaries(spark, fields):
    rng = random.Random(fields)
    files = {
        str(n): rng.choices(rng.sample(LINES, rng.randint(1, 6)), k=40)
        for n in range(400)
    }
    numbered_lines = [
        (name, i // 3, i, line)
        for name, lines in files.items()
        for i, line in enumerate(lines)
    ]
    lines_df = spark.createDataFrame(
        numbered_lines, ["file_name", "block", "line_no", "line"]
    )
    expected = [
        (name, *span)
        for name, lines in files.items()
        for span in reference_records(lines, fields)
    ]
    assert len(expected) > 400
    assert rows(
        find_multiline_records(lines_df, CsvDialect(",", fields), F.lit(True))
    ) == sorted(expected)


def test_loads_thousand_line_field_between_stray_quotes(
    spark, settings, country, tmp_path, store_dir
):
    name = "\n".join(f'{number},"like" a record,North' for number in range(1000))
    malformed_lines = ['1,"stray,North', '4,D,"North']
    lines = [
        malformed_lines[0],
        "2,B,North",
        '3,"' + name.replace('"', '""') + '",South',
        malformed_lines[1],
    ]
    csv_path = write_input_file(
        tmp_path / "districts.csv", HEADER, *lines, *["5,E,South"] * 100
    )
    settings("spark.sql.files.maxPartitionBytes", 2000)
    loaded_df = filings.load_district_file(spark, csv_path, store_dir, country())
    assert rows(loaded_df, "district_id", "district_name") == [
        (2, "B"),
        (3, name),
        (5, "E"),
    ]
    unparsed_df = read_csv_files(spark, csv_path, DISTRICT_FILE_FORMAT).filter(
        "unparsed_line IS NOT NULL"
    )
    assert rows(unparsed_df, "unparsed_line") == list(zip(malformed_lines))


def test_loads_candidate_with_two_multiline_fields(spark, country, tmp_path):
    last_name = "Long\n" * 100
    first_name = "\nName" * 50
    line = f'"{last_name}","{first_name}",1990,2003-09-01,3,Amber,SO,1'
    csv_path = write_input_file(tmp_path / "candidates.csv", CANDIDATE_HEADER, line)
    loaded_df = filings.load_candidate_files(spark, country(), csv_path)
    assert rows(loaded_df, "last_name", "first_name") == [(last_name, first_name)]
