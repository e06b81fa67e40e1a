"""Parse numbers and tokens from raw text submitted by users and terminals."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_DIGITS = 9


def quoted(name: str) -> str:
    """Quote a column name so that it is safe in SQL, even if it contains dots or spaces."""
    return "`" + name.replace("`", "``") + "`"


def _parse_number_sql(expr: str, blank: int | None) -> str:
    trimmed = f"trim({expr})"
    return f"""
        CASE WHEN {trimmed} IS NULL OR {trimmed} = '' THEN {"NULL" if blank is None else blank}
             WHEN octet_length({trimmed}) <= {MAX_DIGITS} AND btrim({trimmed}, '0123456789') = ''
                 THEN cast({trimmed} AS bigint) END"""


def parse_number(column: str, blank: int | None = None) -> Column:
    """Parse a string column as an integer.

    Null, empty and space-only values return ``blank``, and invalid values return null. A valid
    number has up to nine ASCII digits, optionally surrounded by spaces. Spark's cast alone would
    also accept signs, tabs and line breaks.
    """
    return F.expr(_parse_number_sql(quoted(column), blank))


def parse_numbers(columns: Sequence[str], blank: int | None = None) -> Column:
    """Parse multiple columns into an array, using the same rules as ``parse_number``.

    Dozens of separate parsers in one projection generate a method too large for the JVM to compile.
    """
    quoted_columns = ", ".join(map(quoted, columns))
    return F.expr(
        f"transform(array({quoted_columns}), text -> {_parse_number_sql('text', blank)})"
    )


def empty_to_null(column: str) -> Column:
    """Replace empty strings in a column with null."""
    return F.expr(f"nullif({quoted(column)}, '')")


def trim_token_padding(column: str = "token") -> Column:
    """Strip the trailing spaces that fixed-width columns add to a token."""
    return F.rtrim(column)
