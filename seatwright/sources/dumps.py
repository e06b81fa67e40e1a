r"""Read and write tab-separated table dumps in PostgreSQL's ``COPY`` text format.

A dump is UTF-8 without a header, with columns in table order. Null is ``\N``, booleans are ``t``
and ``f``, and dates are ``yyyy-MM-dd``. Line breaks in text are escaped, so dumps are splittable.
"""

import uuid
from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, StringType, StructField, StructType

from seatwright.sources.files import FileSystemClient

NULL = r"\N"

# Replacements for escaping text, applied in this order.
ESCAPE_REPLACEMENTS = [("\\", r"\\"), ("\t", r"\t"), ("\n", r"\n"), ("\r", r"\r")]

# Unescaping one replacement at a time would misread an escaped backslash followed by a letter.
# Backslashes and line feeds are therefore swapped for placeholders starting with a raw line feed,
# which no line can contain, and restored last. Database dumps also escape three control characters
# that don't require it.
UNESCAPE_FIRST_PASS = [
    (r"\\", "\nb"),
    (r"\n", "\nn"),
    (r"\b", "\b"),
    (r"\f", "\f"),
    (r"\v", "\v"),
]
UNESCAPE_SECOND_PASS = [(r"\t", "\t"), (r"\r", "\r"), ("\nb", "\\"), ("\nn", "\n")]


def _replace_all(text: Column, replacements: list[tuple[str, str]]) -> Column:
    for old, new in replacements:
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def _encode_field(
    field: StructField, escapes: list[tuple[str, str]] = ESCAPE_REPLACEMENTS
) -> Column:
    if isinstance(field.dataType, StringType):
        text = _replace_all(F.col(field.name), escapes)
    elif isinstance(field.dataType, BooleanType):
        text = F.expr(f"CASE {field.name} WHEN true THEN 't' WHEN false THEN 'f' END")
    else:
        text = F.expr(f"cast({field.name} AS string)")
    return F.coalesce(text, F.lit(NULL))


def _decode_field(field: StructField, text: str) -> Column:
    """Decode the SQL expression ``text``, returning null for the null marker or invalid input."""
    # Handle nulls before casting: they are common, and each failed cast throws internally.
    text = f"nullif({text}, r'{NULL}')"
    if isinstance(field.dataType, StringType):
        return _replace_all(F.expr(text), UNESCAPE_SECOND_PASS)
    if isinstance(field.dataType, BooleanType):
        return F.expr(f"CASE {text} WHEN 't' THEN true WHEN 'f' THEN false END")
    return F.expr(f"try_cast({text} AS {field.dataType.simpleString()})")


def _is_valid_field(field: StructField, text: str) -> Column:
    # Dates must round-trip, because Spark also accepts a bare year or a date with trailing text.
    is_date = isinstance(field.dataType, DateType)
    is_parsed = (
        f"cast({field.name} AS string) <=> {text}"
        if is_date
        else f"{field.name} IS NOT NULL"
    )
    return F.expr(f"if({text} = r'{NULL}', {field.nullable}, {is_parsed})")


def format_dump_line(table: DataFrame) -> Column:
    """Return an expression that serializes each row as a dump line."""
    return F.concat_ws("\t", *map(_encode_field, table.schema))


def write_dump(table: DataFrame, path: str) -> None:
    """Write a table as a dump. The target directory must not exist yet."""
    table.select(format_dump_line(table)).write.text(path, lineSep="\n")


def publish_dumps(
    lines_df: DataFrame, table_names: Iterable[str], dump_dir: str
) -> None:
    """Write each ``line`` to the dump for its ``table_name``, superseding any earlier dumps.

    The dumps are written to a new subdirectory, then committed with a pointer file once complete.
    """
    fs_client = FileSystemClient(lines_df.sparkSession)
    version_dir = uuid.uuid4().hex
    lines_df.write.partitionBy("table_name").text(
        f"{dump_dir}/{version_dir}", lineSep="\n"
    )
    for table_name in table_names:
        fs_client.make_folder(f"{dump_dir}/{version_dir}/table_name={table_name}")
    fs_client.add_note(f"{dump_dir}/_splits", version_dir)


def resolve_dump_path(spark: SparkSession, dump_dir: str, table_name: str) -> str:
    """Return the path of a table's latest published dump, falling back to ``<table_name>.tsv``."""
    if latest_version := FileSystemClient(spark).latest_note(f"{dump_dir}/_splits"):
        return f"{dump_dir}/{latest_version}/table_name={table_name}"
    return f"{dump_dir}/{table_name}.tsv"


def read_dump(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a dump into typed columns, plus the raw ``line`` and a schema validity flag ``fits``."""
    fields = StructType.fromDDL(schema).fields
    text_exprs = [f"get(texts, {index})" for index in range(len(fields))]
    is_complete = F.expr(f"size(texts) = {len(fields)}")
    # Wrap the split in a generator so it runs once per line, not once per field a filter tests.
    split_once = F.explode(
        F.array(F.split(_replace_all(F.col("value"), UNESCAPE_FIRST_PASS), "\t"))
    )
    return (
        spark.read.text(path)
        .select(F.col("value").alias("line"), split_once.alias("texts"))
        .withColumns(
            {
                field.name: _decode_field(field, text)
                for field, text in zip(fields, text_exprs)
            }
        )
        .withColumn(
            "fits", reduce(and_, map(_is_valid_field, fields, text_exprs), is_complete)
        )
        .drop("texts")
    )


def filter_valid_rows(dump_df: DataFrame, strict: bool = True) -> DataFrame:
    """Return rows matching the schema. If ``strict``, an invalid row fails the job reading it."""
    error_expr = "raise_error(concat('Dump line does not fit its table: ', line))"
    return dump_df.filter(f"if(fits, true, {error_expr})" if strict else "fits").drop(
        "line", "fits"
    )


def profile_table(table_name: str, table: DataFrame) -> DataFrame:
    """Compute per-column statistics in a single pass, for reconciling two copies of a table."""

    def build_stats_expr(field: StructField) -> str:
        column = field.name
        is_string = isinstance(field.dataType, StringType)
        total_chars = f"coalesce(sum(length({column})), 0)" if is_string else "NULL"
        min_value, max_value = (
            ("NULL", "NULL") if is_string else (f"min({column})", f"max({column})")
        )
        return f"""struct(
            '{column}' AS column_name,
            count(*) AS row_count,
            count(*) - count({column}) AS null_count,
            cast({total_chars} AS bigint) AS total_chars,
            cast({min_value} AS string) AS min_value,
            cast({max_value} AS string) AS max_value)"""

    stats_df = table.selectExpr(
        f"array({', '.join(map(build_stats_expr, table.schema))}) AS columns"
    )
    return stats_df.selectExpr(f"'{table_name}' AS table_name", "inline(columns)")


def compute_control_totals(table_name: str, table: DataFrame) -> DataFrame:
    """Compute a table's row count and an order-independent checksum of its rows.

    Each row adds the first 32 bits of the MD5 of its unescaped dump fields, joined by ``|``.
    """
    text = F.concat_ws(
        "|", *(_encode_field(field, escapes=[]) for field in table.schema)
    )
    row_hash = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("decimal(28, 0)")
    # The sum exceeds 63 bits after a few billion rows and then wraps around.
    checksum = f"cast(coalesce(sum(number), 0) % {2**63} AS bigint) AS checksum"
    return table.select(row_hash.alias("number")).selectExpr(
        f"'{table_name}' AS table_name", "count(*) AS row_count", checksum
    )
