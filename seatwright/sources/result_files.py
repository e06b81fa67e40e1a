"""Folders of result files, with a subfolder ``election_id=<id>`` per election.

An export never overwrites anything. It writes such subfolders in a new place, and then a small file
that lists the current one of each election. Readers follow the latest list if there is any.
"""

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwright.sources.csv_files import RESULT_FILE_FORMAT, read_csv_files
from seatwright.sources.files import FileSystemClient, escape_glob_path

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _read_export_manifest(spark: SparkSession, results_dir: str) -> list[str] | None:
    return json.loads(
        FileSystemClient(spark).latest_note(f"{results_dir}/_exports") or "null"
    )


def read_result_files(spark: SparkSession, results_dir: str) -> DataFrame:
    """Read the result sheets in a directory, deriving ``election_id`` from the partition path."""
    manifest = _read_export_manifest(spark, results_dir)
    roots = (
        results_dir
        if manifest is None
        else [escape_glob_path(f"{results_dir}/{p}") for p in manifest]
    )
    election_id_expr = (
        r"try_cast(regexp_extract(file_name, '.*/election_id=(-?[0-9]+)/') AS bigint)"
    )
    return read_csv_files(spark, roots, RESULT_FILE_FORMAT).withColumn(
        "election_id", F.expr(election_id_expr)
    )


def publish_result_files(
    results_df: DataFrame, results_dir: str, election_id: int | None
) -> DataFrame:
    """Write one file per election, superseding all earlier files or only those of ``election_id``.

    Returns the rows as read back from the new files.
    """
    spark = results_df.sparkSession
    export_id = uuid.uuid4().hex
    sorted_df = results_df.repartition("election_id").sortWithinPartitions(
        "election_id", "district_id"
    )
    sorted_df.write.partitionBy("election_id").csv(
        f"{results_dir}/{export_id}", lineSep="\n", **CSV_OPTIONS
    )

    export_path = escape_glob_path(f"{results_dir}/{export_id}")
    partitions = [
        f"{export_id}/{p.rpartition('/')[2]}"
        for p in FileSystemClient(spark).matches(f"{export_path}/*=*")
    ]
    if election_id is not None:
        partitions += [
            p
            for p in _read_export_manifest(spark, results_dir) or ()
            if not p.endswith(f"={election_id}")
        ]
    FileSystemClient(spark).add_note(f"{results_dir}/_exports", json.dumps(partitions))
    return spark.read.csv(export_path, results_df.schema, multiLine=True, **CSV_OPTIONS)
