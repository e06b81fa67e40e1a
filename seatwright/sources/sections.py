r"""Split a plain-text database dump into one section per table.

A section starts with ``COPY <table> (<columns>) FROM stdin;`` and ends with a line that is exactly
``\.``. Every line in between is data, even if it looks like a start marker.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SECTION_START_PATTERN = r"^COPY (\S+) \((.*)\) FROM stdin;$"
SECTION_END_MARKER = "\\."

# Limits the rows collected to the driver. No realistic database has this many tables in one schema.
MAX_SECTIONS = 10_000


@dataclass(frozen=True)
class Section:
    """One table's section of a dump, with the line numbers of its start and end markers."""

    table_name: str
    column_names: list[str]
    start_line: int
    end_line: int


def _count_preceding(line_numbers: list[int]) -> Column:
    numbers = F.lit(line_numbers).cast("array<bigint>")
    return F.size(F.filter(numbers, lambda number: number < F.col("line_no")))


def _is_section_start() -> Column:
    return F.col("line").startswith("COPY ") & F.col("line").rlike(
        SECTION_START_PATTERN
    )


def is_section_marker() -> Column:
    """Check whether ``line`` could start or end a section. ``find_sections`` needs only these."""
    return (F.col("line") == SECTION_END_MARKER) | _is_section_start()


def find_sections(lines_df: DataFrame) -> list[Section]:
    """Find the sections in a dump's numbered lines.

    Each section begins at the first start marker after the previous end marker.
    """
    end_markers = (
        lines_df.filter(F.col("line") == SECTION_END_MARKER)
        .orderBy("line_no")
        .take(MAX_SECTIONS + 1)
    )
    if len(end_markers) > MAX_SECTIONS:
        raise ValueError(f"The dump has more than {MAX_SECTIONS} sections.")
    end_lines = [row.line_no for row in end_markers]
    start_markers_df = (
        lines_df.filter(_is_section_start())
        .groupBy(_count_preceding(end_lines).alias("closed_before"))
        .agg(F.min("line_no"), F.min_by("line", "line_no"))
    )
    sections = {}
    for end_index, start_line, line in sorted(start_markers_df.collect()):
        table_name, columns = re.match(SECTION_START_PATTERN, line.rstrip()).groups()
        if end_index == len(end_lines):
            raise ValueError(
                f"The section of {table_name} in line {start_line} is never closed."
            )
        if table_name in sections or not re.fullmatch(r"\w[\w.]*", table_name):
            raise ValueError(
                f"The table name {table_name} in line {start_line} is repeated or unusable."
            )
        sections[table_name] = Section(
            table_name, columns.split(", "), start_line, end_lines[end_index]
        )
    if not sections:
        raise ValueError("The dump has no section.")
    return list(sections.values())


def extract_data_lines(lines_df: DataFrame, sections: list[Section]) -> DataFrame:
    """Return the ``table_name`` and ``line`` of every data line in the given sections."""
    table_name_exprs = (
        F.when(F.col("line_no").between(s.start_line + 1, s.end_line - 1), s.table_name)
        for s in sections
    )
    tagged_df = lines_df.select(
        F.coalesce(*table_name_exprs).alias("table_name"), "line"
    )
    return tagged_df.filter("table_name IS NOT NULL")
