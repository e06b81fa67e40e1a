"""Fan-out operators that expand each input row into multiple rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwright.session import get_shuffle_partitions

# Counts are split into spans of each length in turn before being exploded into individual rows.
SPAN_LENGTHS = (100_000_000, 10_000)


def repeat_rows(
    rows: DataFrame,
    count: str,
    number: str,
    order: Sequence[str] = (),
    num_partitions: int | None = None,
) -> DataFrame:
    """Explode each row into ``count`` copies, numbered from 1 in the column ``number``.

    Null, zero and negative counts produce no rows. Counts can be heavily skewed and reach billions,
    so they are split into spans and repartitioned first; only the spans are shuffled. Spans are
    range-partitioned by ``order`` if given. ``num_partitions`` defaults to the session's shuffle
    partition count.
    """
    other_columns = [name for name in rows.columns if name != count]
    spans = rows.filter(f"{count} > 0").selectExpr(
        *other_columns, "1L AS span_start", f"cast({count} AS bigint) AS span_end"
    )
    for length in SPAN_LENGTHS:
        span_starts = F.expr(f"explode(sequence(span_start, span_end, {length}))")
        spans = spans.withColumn("span_start", span_starts)
        spans = spans.withColumn(
            "span_end", F.expr(f"least(span_end, span_start + {length - 1})")
        )
    repartition = spans.repartitionByRange if order else spans.repartition
    spans = repartition(
        num_partitions or get_shuffle_partitions(rows.sparkSession),
        *(order or other_columns),
        "span_start",
    )
    return spans.selectExpr(
        *other_columns, f"explode(sequence(span_start, span_end)) AS {number}"
    )


def cross_join_small_list(rows: DataFrame, small_df: DataFrame) -> DataFrame:
    """Cross join ``rows`` with a small, fixed-size DataFrame.

    ``small_df`` is collected into a single array, so its size must not grow with the number of
    votes. Examples are the election calendar and the parties in the national chart.
    """
    entries = small_df.selectExpr("collect_list(struct(*))").scalar()
    return rows.withColumn("entries", entries).selectExpr(
        "* EXCEPT (entries)", "inline(entries)"
    )
