"""Reader for input files: UTF-8 CSV with a header, delimited by commas or semicolons."""

import csv
from collections import defaultdict
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwright.functions.records import collect_sorted_list
from seatwright.functions.text import quoted
from seatwright.operators.joins import fits_broadcast, never_broadcast
from seatwright.sources.files import FileSystemClient, escape_glob_path
from seatwright.sources.lines import read_lines, with_line_numbers
from seatwright.sources.quoting import CsvDialect, find_multiline_records
from seatwright.sources.scratch import materialize

SEPARATORS = (",", ";")
MAX_CONCURRENT_HEADER_READS = 16


@dataclass(frozen=True)
class FileFormat:
    """Expected schema of one type of input file. Header matching ignores order and case.

    Attributes:
        columns: Mapping of column name to data type.
        aliases: Mapping of alternative lowercase header name to column name.
        optional: Columns that may be missing from a file and are then filled with nulls.
        open_suffixes: Name suffixes of additional columns to keep as strings.
        has_free_text: Whether a quoted value may contain lines that look like valid records.
    """

    columns: Mapping[str, str]
    aliases: Mapping[str, str]
    optional: tuple[str, ...] = ()
    open_suffixes: tuple[str, ...] = ()
    has_free_text: bool = True


# The aliases are the header names used in the files published for German federal elections.
DISTRICT_FILE_FORMAT = FileFormat(
    columns={
        "district_number": "string",
        "district_name": "string",
        "state_name": "string",
    },
    aliases={
        "wahlkreisnummer": "district_number",
        "wahlkreisname": "district_name",
        "bundesland": "state_name",
    },
)
CANDIDATE_FILE_FORMAT = FileFormat(
    columns={
        "last_name": "string",
        "first_name": "string",
        "birth_year": "string",
        "election_date": "string",
        "district_id": "bigint",
        "party_name": "string",
        "state_code": "string",
        "list_position": "string",
    },
    aliases={
        "nachname": "last_name",
        "vorname": "first_name",
        "jahrgang": "birth_year",
        "wahltermin": "election_date",
        "wahlkreis": "district_id",
        "partei": "party_name",
        "bundesland": "state_code",
        "listenplatz": "list_position",
    },
)
RESULT_FILE_FORMAT = FileFormat(
    columns={
        "sheet_id": "bigint",
        "district_id": "bigint",
        "voters": "string",
        "voted": "string",
        "invalid_s1": "string",
        "valid_s1": "string",
        "others_s1": "string",
        "invalid_s2": "string",
        "valid_s2": "string",
        "others_s2": "string",
    },
    aliases={
        "wahlkreisnr": "district_id",
        "übrige_s1": "others_s1",
        "übrige_s2": "others_s2",
    },
    optional=("sheet_id", "others_s1", "others_s2"),
    open_suffixes=("_s1", "_s2"),
    has_free_text=False,
)


def _group_files_by_header(
    spark: SparkSession, path: str | list[str]
) -> dict[str, list[str]]:
    roots = path if isinstance(path, list) else [str(path)]
    uris = spark.read.option("recursiveFileLookup", True).text(roots).inputFiles()
    paths = sorted(map(unquote, uris))
    with ThreadPoolExecutor(MAX_CONCURRENT_HEADER_READS) as pool:
        headers = pool.map(FileSystemClient(spark).first_line, paths)
    groups = defaultdict(list)
    for file_path, header in zip(paths, headers):
        if header is not None:
            groups[header.removeprefix("\N{BYTE ORDER MARK}")].append(
                escape_glob_path(file_path)
            )
    return groups


def _merge_multiline_records(
    lines_df: DataFrame, dialect: CsvDialect, file_format: FileFormat
) -> list[DataFrame]:
    """Return the parsed single-line records and the reassembled text of the multiline records."""
    lines_df = with_line_numbers(lines_df)
    may_continue = F.lit(file_format.has_free_text) | F.isnotnull("unparsed_line")
    ranges_df = materialize(
        find_multiline_records(lines_df, dialect, may_continue), "long-records"
    )
    line_map_df = ranges_df.selectExpr(
        "file_name", "first", "explode(sequence(first, last)) AS line_no"
    )
    line_map_df = (
        F.broadcast(line_map_df)
        if fits_broadcast(line_map_df)
        else never_broadcast(line_map_df)
    )
    tagged_df = lines_df.join(line_map_df, ["file_name", "line_no"], "left")
    record_text = F.array_join(collect_sorted_list("line", ["line_no"]), "\n").alias(
        "line"
    )
    multiline_df = (
        tagged_df.filter("first IS NOT NULL")
        .groupBy("file_name", "first")
        .agg(record_text)
    )
    return [tagged_df.filter("first IS NULL"), multiline_df]


def _read_csv_group(
    spark: SparkSession, paths: list[str], header: str, file_format: FileFormat
) -> DataFrame:
    separator = max(SEPARATORS, key=header.count)
    header_names = [
        name.strip().lower() for name in next(csv.reader([header], delimiter=separator))
    ]
    aliases = {
        alias: name
        for alias, name in file_format.aliases.items()
        if name not in header_names
    }
    column_names = [
        aliases.get(header_name, header_name) for header_name in header_names
    ]
    missing_cols = [name for name in file_format.columns if name not in column_names]
    if missing_required := [
        name for name in missing_cols if name not in file_format.optional
    ]:
        raise ValueError(f"{paths[0]} lacks the columns {', '.join(missing_required)}.")

    selected_cols = [
        name
        for name in column_names
        if name in file_format.columns or name.endswith(file_format.open_suffixes)
    ]
    fields = [
        f"{quoted(name if name in selected_cols else f'unused_{index}')} {file_format.columns.get(name, 'string')}"
        for index, name in enumerate(column_names)
    ]
    dialect = CsvDialect(separator, len(column_names))
    options = {"sep": separator, "escape": '"', "columnNameOfCorruptRecord": "misfit"}

    def parse_lines(lines_df: DataFrame) -> DataFrame:
        text = F.regexp_replace("line", r"\r\z", "")
        record = F.from_csv(text, ", ".join([*fields, "misfit string"]), options)
        is_valid = dialect.is_record(F.col("line")) & F.isnull("record.misfit")
        is_content = ~text.isin(header, "")
        parsed_df = lines_df.withColumns({"record": record, "is_content": is_content})
        return parsed_df.withColumn("unparsed_line", F.when(~is_valid, text))

    lines_df = materialize(parse_lines(read_lines(spark, paths)), "parsed-lines")
    if not lines_df.filter(dialect.opens_record(F.col("unparsed_line"))).isEmpty():
        single_line_df, multiline_df = _merge_multiline_records(
            lines_df, dialect, file_format
        )
        lines_df = single_line_df.unionByName(
            parse_lines(multiline_df), allowMissingColumns=True
        )
        lines_df = materialize(lines_df.drop("line"), "parsed-records")
    return lines_df.filter("is_content").selectExpr(
        *(f"record.{quoted(name)}" for name in selected_cols),
        *(
            f"cast(NULL AS {file_format.columns[name]}) AS {name}"
            for name in missing_cols
        ),
        "unparsed_line",
        "file_name",
    )


def read_csv_files(
    spark: SparkSession, path: str | list[str], file_format: FileFormat
) -> DataFrame:
    """Read records from a file, or recursively from directories, and add their ``file_name``.

    Files may differ in separator and columns. The driver reads only the headers; Spark then parses
    all files with the same header together, line by line, in a single pass. A line with the wrong
    field count, a type mismatch or a stray quote is captured in ``unparsed_line`` and never affects
    other lines. Lines end in LF or CRLF, and a quoted value may span any number of lines.
    """
    groups = _group_files_by_header(spark, path)
    if not groups:
        raise FileNotFoundError(f"{path} holds no file with a header.")
    group_dfs = [
        _read_csv_group(spark, paths, header, file_format)
        for header, paths in sorted(groups.items())
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), group_dfs
    )
