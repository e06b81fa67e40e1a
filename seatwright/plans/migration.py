"""Store migration between systems using tab-separated dumps."""

from collections.abc import Iterable
from dataclasses import asdict
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwright.operators import filings
from seatwright.schemas import TABLE_SCHEMAS
from seatwright.sources import dumps, normalized, sections, seeds, votes
from seatwright.sources.background import Background
from seatwright.sources.lines import (
    compute_block_offsets,
    fixed_splits,
    summarize_blocks,
    read_lines,
    with_line_numbers,
)
from seatwright.sources.normalized import MINIMAL_SCHEMAS, NORMALIZED_SCHEMAS
from seatwright.sources.scratch import materialize, new_scratch_path, scratch_scope
from seatwright.sources.store import Snapshot, StoreSource, Store, open_snapshot

# Large tables come first so that the small ones can use idle cluster capacity.
DUMPED_TABLES = (
    "votes",
    "voters",
    "nominations",
    "parties",
    "districts",
    "states",
    "elections",
)


def _profile_tables(store: Snapshot, table_names: Iterable[str]) -> DataFrame:
    return reduce(
        DataFrame.unionByName,
        (dumps.profile_table(name, store.table(name)) for name in table_names),
    )


def export_dumps(spark: SparkSession, data_dir: StoreSource, dump_dir: str) -> None:
    """Write each base table as a tab-separated dump to a new ``<table>.tsv`` directory."""
    tables = votes.read_base_tables(open_snapshot(spark, data_dir), DUMPED_TABLES)
    with Background(spark) as writes:
        for name in DUMPED_TABLES:
            writes.start(dumps.write_dump, tables[name], f"{dump_dir}/{name}.tsv")


def import_dumps(
    spark: SparkSession,
    dump_dir: str,
    store_dir: str | None = None,
    quarantine: bool = False,
) -> DataFrame:
    """Overwrite a store with the ``<table>.tsv`` dumps, each a file or a directory of files.

    A line that doesn't match its table's schema fails the import and leaves the store unchanged.
    With ``quarantine``, it is written to ``rejected_dump_lines`` instead, which costs a second pass.
    Returns a profile of every imported column for comparison with the source system.
    """
    store = Store(spark, store_dir or new_scratch_path(spark, "store"))
    with store.update(reset=True) as update:
        for name in DUMPED_TABLES:
            dump = dumps.read_dump(
                spark,
                dumps.resolve_dump_path(spark, dump_dir, name),
                TABLE_SCHEMAS[name],
            )
            update.replace(name, dumps.filter_valid_rows(dump, strict=not quarantine))
            if quarantine:
                rejected = dump.filter("NOT fits").selectExpr(
                    f"'{name}' AS table_name", "line"
                )
                update.append("rejected_dump_lines", rejected)
    return _profile_tables(store, DUMPED_TABLES)


def import_table_dumps(
    spark: SparkSession,
    data_dir: StoreSource,
    store_dir: str | None = None,
    dump_dir: str | None = None,
) -> DataFrame:
    """Export a whole store and verify the round trip by importing the dumps into another store.

    Returns the profile of the restored tables.
    """
    dump_dir = dump_dir or new_scratch_path(spark, "dumps")
    export_dumps(spark, data_dir, dump_dir)
    return import_dumps(spark, dump_dir, store_dir)


def split_database_dump(
    spark: SparkSession, dump_file: str, output_dir: str | None = None
) -> DataFrame:
    """Split a plain-text database dump into one importable dump per table.

    Tables and columns are inferred from the file, which is split across tasks like any text input.
    The new dumps atomically replace those in ``output_dir``. An unterminated section fails the job
    before anything is replaced. Returns each section with the number of lines and bytes written.
    """
    dump_dir = output_dir or new_scratch_path(spark, "dumps")
    lines = read_lines(spark, [dump_file])
    if len(lines.inputFiles()) != 1:
        raise ValueError(f"{dump_file} must be one file.")
    with scratch_scope(spark), fixed_splits(spark):
        block_summary = summarize_blocks(lines, sections.is_section_marker())
        block_offsets = compute_block_offsets(block_summary)
        lines = with_line_numbers(lines, block_offsets)
        table_sections = sections.find_sections(
            with_line_numbers(block_summary, block_offsets)
        )
        table_names = [section.table_name for section in table_sections]
        dumps.publish_dumps(
            sections.extract_data_lines(lines, table_sections), table_names, dump_dir
        )

    def compute_section_stats(section: sections.Section) -> DataFrame:
        path = dumps.resolve_dump_path(spark, dump_dir, section.table_name)
        return spark.read.text(path, lineSep="\n").select(
            *(F.lit(value).alias(name) for name, value in asdict(section).items()),
            F.expr("count(*) AS row_count"),
            F.expr("coalesce(sum(octet_length(value)), 0) AS total_bytes"),
        )

    line_number_casts = {
        name: F.col(name).cast("bigint") for name in ("start_line", "end_line")
    }
    return reduce(
        DataFrame.unionByName, map(compute_section_stats, table_sections)
    ).withColumns(line_number_casts)


def import_normalized_dumps(
    spark: SparkSession,
    dump_dir: str,
    store_dir: str | None = None,
    bare: bool = False,
    data_dir: str | None = None,
) -> DataFrame:
    """Overwrite a store with the eleven table dumps of a normalized relational database.

    See ``sources.normalized`` for the schemas. Rows are stored unchanged, and votes use the same
    layout as ``write_vote_store``. Candidacies and list positions are also converted to
    ``nominations``, or written to ``unresolved_nominations`` with a reason. A line that doesn't
    match its schema fails the import and leaves the store unchanged. Returns control totals for
    the stored tables.

    With ``bare``, the state and party dumps omit base seats and display order. These are taken
    from the tables in ``data_dir`` if given, and otherwise from the built-in German seed data.
    """
    schemas = NORMALIZED_SCHEMAS | (MINIMAL_SCHEMAS if bare else {})
    paths = {name: dumps.resolve_dump_path(spark, dump_dir, name) for name in schemas}
    dump_tables = {
        n: dumps.filter_valid_rows(dumps.read_dump(spark, paths[n], schemas[n]))
        for n in schemas
    }
    tables = dump_tables | {"party_lists": normalized.party_lists(dump_tables)}
    if bare:
        read_reference_table = (
            Store(spark, data_dir).table if data_dir else partial(seeds.german, spark)
        )
        tables["states"] = normalized.enrich_states(
            dump_tables, read_reference_table("states")
        )
        tables["parties"] = normalized.enrich_parties(
            dump_tables, read_reference_table("parties")
        )
    vote_dfs = [
        tables.pop(n).withColumn("kind", F.lit(k)) for k, n in votes.VOTE_TABLES.items()
    ]
    all_votes = reduce(DataFrame.unionByName, vote_dfs)

    store = Store(spark, store_dir or new_scratch_path(spark, "store"))
    with store.update(reset=True) as update:
        for name, df in tables.items():
            update.replace(name, df)
        # Cache the votes so they are parsed only once across the count, range sampling and shuffle.
        vote_count = update.cache_on_disk(all_votes)
        votes.replace_bulk_votes(update, votes.clustered(all_votes, vote_count))
        nominations = materialize(normalized.nominations(dump_tables), "nominations")
        update.replace(
            "unresolved_nominations", nominations.filter("reason IS NOT NULL")
        )
        empty_nominations = update.table("nominations")
        resolved = nominations.filter("reason IS NULL")
        update.replace(
            "nominations", filings.merge_nominations(empty_nominations, resolved)
        )

    totals = (
        dumps.compute_control_totals(n, store.table(n).select(*dump_tables[n].columns))
        for n in dump_tables
    )
    return reduce(DataFrame.unionByName, totals)
