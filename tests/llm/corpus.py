"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwright.llm.support.texts import Texts

SYLLABLES = ["an", "er", "th", "ing", "ou", "ré", "sh", "tion", "ü", "ly", "qu", "os"]

# Names that operators use for temporary or output columns.
COLLIDING_COLUMN_NAMES = (
    """annotation batch block bucket checksum copy count counts document_key label
    length lines node order others point root route row score shard size spans strip weight windows
    words""".split()
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "?!",
    "ÄÖ 語 😀 x y\x0bz\x00",
    "same",
    "same",
]


def generate_prose(n_words: int, seed: int) -> str:
    """Generate a text of random pseudo-words, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    """Apply ``n_edits`` random word substitutions, insertions or deletions to a text."""
    rng, words = random.Random(seed), text.split()
    for edit_index in range(n_edits):
        pos, (n_deleted, n_inserted) = rng.randrange(len(words)), rng.choice(
            [(1, 1), (0, 1), (1, 0)]
        )
        words[pos : pos + n_deleted] = [f"new{seed}x{edit_index}"] * n_inserted
    return " ".join(words)


def generate_corrupted_text(n_words: int, seed: int) -> str:
    """Generate text with one of three corruption patterns, selected by the seed."""
    words = generate_prose(n_words, seed).split()
    variants = " | ".join(words), "$$$ ".join(words), "!! ".join(words).upper()
    return variants[seed % len(variants)]


def plain_words(text: str | None) -> list[str]:
    """Split text into case-folded alphanumeric tokens."""
    return re.findall(r"[^\W_]+", (text or "").casefold())


def flatten_texts(*texts: str) -> Texts:
    """Convert strings to the ``Texts`` representation used by the vectorized code."""
    return Texts.of(pa.array(texts, pa.string()))


def table(
    spark: SparkSession, rows: Iterable[tuple], **types: pa.DataType
) -> DataFrame:
    """Create a DataFrame with three partitions from rows and Arrow column types."""
    records = [dict(zip(types, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, pa.schema(types))
    ).repartition(3)


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` pairs."""
    return table(spark, rows, doc_id=pa.int64(), text=pa.string())


def make_labels_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, quality)`` pairs."""
    return table(spark, rows, doc_id=pa.int64(), quality=pa.int32())


def with_colliding_columns(docs_df: DataFrame) -> DataFrame:
    """Add a column with the literal 'mine' for each name in ``COLLIDING_COLUMN_NAMES``."""
    return docs_df.withColumns({name: F.lit("mine") for name in COLLIDING_COLUMN_NAMES})


def assert_colliding_columns_preserved(result: pa.Table, *overwritten: str) -> None:
    """Assert that names are unique and colliding columns are unchanged unless ``overwritten``."""
    assert len(set(result.column_names)) == result.num_columns
    for name in set(COLLIDING_COLUMN_NAMES) - set(overwritten):
        assert set(result[name].to_pylist()) == {"mine"}


def read_pairs(
    data_dir: str, table_name: str, key_col: str, value_col: str
) -> list[tuple]:
    """Read two columns of a sample table as key-value pairs."""
    columns = pq.read_table(f"{data_dir}/{table_name}.parquet").to_pydict()
    return list(zip(columns[key_col], columns[value_col]))
