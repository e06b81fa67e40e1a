"""Detect multiline CSV records in files that are split across tasks.

Whether a line starts inside quotes depends on all preceding lines. Each line containing a quote is
therefore parsed for both states, and prefix scans over the file's blocks determine which applies:

1. Parsed from inside quotes, a line either stays inside or is a *stop*. A running count of stops
   splits a file into *segments*, and a record that opens in a segment can end only at the next stop.
2. A running sum of separators shows whether that record has the expected field count. If not, or if
   the stop is malformed, the opening quote is treated as a stray quote and affects no other line.
3. A stop may also look like the start of a record. It is one only if no record ends on that line,
   so in a run of such stops every other one starts a record.

Record length is unbounded, and only a few numbers are shuffled for each line containing a quote.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatwright.operators.joins import never_broadcast
from seatwright.operators.scans import with_prefix_aggregates
from seatwright.sources.scratch import materialize

_QUOTED_TEXT_PATTERN = '(?:[^"]++|"")*+'


@dataclass(frozen=True)
class CsvDialect:
    """CSV separator and field count. Quotes are special only at a field's start or in quotes."""

    separator: str
    fields: int

    @property
    def _field(self) -> str:
        return rf'(?:"{_QUOTED_TEXT_PATTERN}"|(?!")[^{self.separator}\r\n]*+)'

    def is_record(self, text: Column) -> Column:
        """Check whether ``text`` has the expected field count and no unclosed quotes."""
        return self._ends_cleanly(text, f"{{{self.fields - 1}}}")

    def _ends_cleanly(self, text: Column, quantifier: str = "*+") -> Column:
        return text.rlike(
            rf"\A{self._field}(?:{self.separator}{self._field}){quantifier}\r?\z"
        )

    def _ends_in_quotes(self, text: Column) -> Column:
        return text.rlike(
            rf'\A(?:{self._field}{self.separator})*+"{_QUOTED_TEXT_PATTERN}\z'
        )

    def _separators(self, text: Column) -> Column:
        return F.regexp_count(text, F.lit(rf"\G{self._field}{self.separator}"))

    def opens_record(self, line: Column) -> Column:
        """Check whether a line ends inside quotes when parsed as the start of a record."""
        return line.contains('"') & self._ends_in_quotes(line)

    def readings(self, line: Column, may_continue: Column) -> list[Column]:
        """Return a line's parse state columns, both as a record start and from inside quotes."""
        continuation = F.concat(F.lit('"'), line)
        return [
            F.when(self.opens_record(line), self._separators(line)).alias(
                "opens_after"
            ),
            (~(may_continue & self._ends_in_quotes(continuation))).alias("is_stop"),
            (may_continue & self._ends_cleanly(continuation)).alias("closes"),
            self._separators(continuation).alias("separators"),
        ]


def _scan(df: DataFrame, agg_func: str, **exprs: str) -> DataFrame:
    return with_prefix_aggregates(
        df, "file_name", "block", ["line_no"], agg_func, **exprs
    )


def _candidates(parse_states_df: DataFrame, field_count: int) -> DataFrame:
    """Find stops that could end a complete record starting at or after the previous stop."""
    scanned_df = _scan(
        parse_states_df, "sum", stops="int(is_stop)", passed="separators"
    )
    scanned_df = materialize(
        scanned_df.filter("closes OR opens_after IS NOT NULL"), "quotes"
    )
    starts_df = scanned_df.filter("opens_after IS NOT NULL").selectExpr(
        "file_name",
        "stops + int(is_stop) AS segment",
        f"passed + separators + {field_count - 1} - opens_after AS passed",
        "if(is_stop, line_no, NULL) AS from_stop",
        "if(is_stop, NULL, line_no) AS from_within",
    )
    join_keys = ["file_name", "segment", "passed"]
    earliest_starts_df = starts_df.groupBy(join_keys).agg(
        *(F.min(c).alias(c) for c in ("from_stop", "from_within"))
    )
    ends_df = scanned_df.filter("closes").selectExpr(
        "file_name",
        "stops AS segment",
        "passed + separators AS passed",
        "block",
        "line_no",
    )
    return materialize(
        ends_df.join(never_broadcast(earliest_starts_df), join_keys),
        "candidate-records",
    )


def find_multiline_records(
    lines_df: DataFrame, dialect: CsvDialect, may_continue: Column
) -> DataFrame:
    """Return each multiline record's ``file_name`` and its ``first`` and ``last`` line numbers.

    ``lines_df`` must include ``line_no`` and ``block``. The result is equivalent to parsing each
    file sequentially and skipping any line that doesn't start a complete record. Only lines that
    satisfy ``may_continue`` can be continuation lines.
    """
    parse_states_df = lines_df.filter(
        F.col("line").contains('"') | ~may_continue
    ).select(
        "file_name", "block", "line_no", *dialect.readings(F.col("line"), may_continue)
    )
    is_consecutive = "previous <=> segment - 1"
    is_unambiguous = f"from_within IS NOT NULL OR NOT {is_consecutive}"
    runs_df = _scan(
        _candidates(parse_states_df, dialect.fields), "max", previous="segment"
    )
    runs_df = _scan(runs_df, "max", certain=f"if({is_unambiguous}, segment, NULL)")
    is_stop_consumed = f"{is_consecutive} AND (previous - certain) % 2 = 0"
    first_line_expr = (
        f"coalesce(if({is_stop_consumed}, NULL, from_stop), from_within) AS first"
    )
    return runs_df.selectExpr("file_name", first_line_expr, "line_no AS last").filter(
        "first IS NOT NULL"
    )
