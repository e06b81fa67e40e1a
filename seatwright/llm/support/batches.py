"""Handing the texts of a DataFrame to vectorized Python code, a bounded chunk at a time."""

from collections.abc import Callable, Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from seatwright.llm.support.documents import text_bytes, unique_column_name
from seatwright.llm.support.texts import CHUNK_BYTES, Texts, chunk_bounds


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], limit: int = CHUNK_BYTES
) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """A task's rows and their ``text`` column, about ``limit`` bytes at a time."""
    for batch in batches:
        for bounds in chunk_bounds(batch["text"], limit):
            rows = batch[bounds]
            yield rows, Texts.of(rows["text"])


def annotate_column(
    rows: DataFrame,
    source: Column,
    schema: str,
    describe: Callable[[Iterator[pa.Array]], Iterable[Mapping]],
) -> DataFrame:
    """Add the columns of ``schema``, which ``describe`` computes from a task's ``source`` values.

    Only that one column is sent to Python.
    """
    fields = StructType.fromDDL(schema)
    arrow_schema = pa.schema(to_arrow_type(fields))

    @F.arrow_udf(fields)
    def described(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for columns in describe(batches):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema).to_struct_array()

    # Going through a generator keeps a later filter from evaluating the function a second time.
    name = unique_column_name(rows, "annotation")
    annotated = rows.withColumn(name, F.explode(F.array(described(source)))).drop(
        *fields.names
    )
    return annotated.select("*", f"{name}.*").drop(name)


def annotate(
    docs: DataFrame,
    schema: str,
    start: Callable[[], Callable[[Texts], Mapping]],
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns of ``schema``, computed from each text.

    Each task calls ``start`` once, and then the function it returns for every chunk of texts.
    """

    def describe_chunks(batches: Iterator[pa.Array]) -> Iterator[Mapping]:
        describe = None
        for texts in batches:
            describe = describe or start()
            for bounds in chunk_bounds(texts, chunk_bytes):
                yield describe(Texts.of(texts[bounds]))

    return annotate_column(docs, text_bytes(), schema, describe_chunks)
