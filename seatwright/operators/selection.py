"""Find the n-th lowest id of each group without sorting a whole group in a single task."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwright.functions.arithmetic import cast_to_wide_type
from seatwright.sources.scratch import materialize

NUM_BUCKETS = 2**20

_BOUNDS = "struct(min(id) AS low, max(id) AS high) AS bounds"


def _narrow_bounds(
    ids_in_range: DataFrame, group_columns: list[str], num_buckets: int
) -> DataFrame:
    """Return, per group, the ``bounds`` of the target id's bucket and its rank within that bucket."""
    bucket_width = (
        f"(({cast_to_wide_type('bounds.high')} - bounds.low) div {num_buckets} + 1)"
    )
    group_window = f"PARTITION BY {', '.join(group_columns)}"
    return (
        ids_in_range.groupBy(
            *group_columns, "wanted", F.expr(f"id div {bucket_width} AS slice_no")
        )
        .agg(F.expr("count(*) AS size"), F.expr(_BOUNDS))
        .selectExpr(
            *group_columns,
            "bounds",
            "size",
            f"least(wanted, sum(size) OVER ({group_window})) AS wanted",
            f"sum(size) OVER ({group_window} ORDER BY slice_no) - size AS before",
        )
        .filter("wanted > before AND wanted <= before + size")
        .selectExpr(*group_columns, "bounds", "wanted - before AS wanted")
    )


def find_nth_lowest(
    df: DataFrame,
    group_columns: list[str],
    id_column: str,
    n_column: str,
    num_buckets: int = NUM_BUCKETS,
) -> DataFrame:
    """Return each group's n-th lowest id as ``cutoff``, or its highest if it has fewer than n ids.

    The values of ``n_column`` must be positive and constant within a group. Each pass splits the
    remaining search range into ``num_buckets`` equal-width buckets (at least three), counts the ids
    in each, and narrows to the bucket where the cumulative count reaches n. No task needs more of a
    group than its bucket counts. Sequential ids take one or two passes, and arbitrary 64-bit ids
    take at most four.
    """
    ids = df.selectExpr(*group_columns, f"{id_column} AS id", f"{n_column} AS wanted")
    bounds = ids.selectExpr(_BOUNDS).scalar()
    ids_in_range = ids.withColumn("bounds", bounds)
    while True:
        group_bounds = materialize(
            _narrow_bounds(ids_in_range, group_columns, num_buckets), "id-ranges"
        )
        if group_bounds.filter("bounds.low < bounds.high").isEmpty():
            return group_bounds.selectExpr(*group_columns, "bounds.high AS cutoff")
        ids_in_range = ids.drop("wanted").join(group_bounds, group_columns)
        ids_in_range = ids_in_range.filter("id BETWEEN bounds.low AND bounds.high")
