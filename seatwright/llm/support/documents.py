"""Helpers for reading document text, building document keys, and joining results or labels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DOC_KEY = ["doc_id", "checksum"]


def text_or_empty() -> Column:
    """Return ``text`` with nulls replaced by the empty string."""
    return F.coalesce("text", F.lit(""))


def text_bytes() -> Column:
    """Return ``text`` as UTF-8 bytes, treating null as empty."""
    return text_or_empty().cast("binary")


def doc_id_or_surrogate() -> Column:
    """Return ``doc_id`` or, if it is null, a surrogate ID of at least 2^62 hashed from the text."""
    surrogate_id = F.shiftrightunsigned(F.xxhash64(text_or_empty()), 2) + (1 << 62)
    return F.coalesce(F.col("doc_id").cast("long"), surrogate_id)


def key_columns() -> list[Column]:
    """Return the ``DOC_KEY`` columns, which are never null and distinguish texts sharing an ID."""
    return [
        doc_id_or_surrogate().alias("doc_id"),
        F.crc32(text_bytes()).alias("checksum"),
    ]


def select_keyed_texts(docs_df: DataFrame) -> DataFrame:
    """Select the ``DOC_KEY`` columns and ``text`` as bytes."""
    return docs_df.select(*key_columns(), text_bytes().alias("text"))


def total_bytes(docs_df: DataFrame) -> int:
    """Return the total text size in bytes, plus one byte per row."""
    return docs_df.select(F.sum(F.octet_length(text_or_empty()) + 1)).first()[0] or 0


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def join_on_doc_key(
    docs_df: DataFrame, results_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join the columns of ``results_df``, which must be unique on ``DOC_KEY``, onto documents."""
    join_key = unique_column_name(docs_df, "document_key")
    result_cols = results_df.drop(*DOC_KEY).columns
    keyed_df = docs_df.withColumn(join_key, F.array(*key_columns())).drop(*result_cols)
    return keyed_df.join(
        results_df.select(F.array(*DOC_KEY).alias(join_key), *result_cols),
        join_key,
        how,
    ).drop(join_key)


def select_unambiguous_labels(labels_df: DataFrame, label_col: str) -> DataFrame:
    """Return ``doc_id`` and ``label`` for IDs labelled 0 or 1, dropping IDs that have both."""
    normalized_df = labels_df.select(
        "doc_id", F.col(label_col).cast("int").alias("label")
    )
    return (
        normalized_df.filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
        .drop("highest")
    )
