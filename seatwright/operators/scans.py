"""Running totals over groups that may be too large for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatwright.operators.joins import never_broadcast

# SQL templates for merging two partial aggregates, either of which may be null.
_COMBINE_TEMPLATES = {
    "sum": "coalesce({}, 0) + coalesce({}, 0)",
    "bit_xor": "coalesce({}, 0) ^ coalesce({}, 0)",
    "max": "greatest({}, {})",
}


def with_prefix_aggregates(
    rows: DataFrame,
    key: str,
    bucket_expr: str,
    order: Sequence[str],
    agg_func: str,
    **value_exprs: str,
) -> DataFrame:
    """Add a column per SQL expression in ``value_exprs``, aggregated over the key's preceding rows.

    This is a parallel prefix scan, with ``agg_func`` one of 'sum', 'bit_xor' or 'max'. The SQL
    expression ``bucket_expr`` splits each group into buckets; it must be non-null and
    non-decreasing when rows are sorted by ``order``. Row-level windows are partitioned by bucket,
    and only one aggregate row per bucket is carried forward to later buckets. For a group's first
    row, 'max' is null and the other aggregates are 0.
    """
    bucketed = rows.withColumn("span", F.expr(bucket_expr))
    agg_exprs = {
        name: F.expr(f"{agg_func}({expr})") for name, expr in value_exprs.items()
    }
    frame = Window.unboundedPreceding, -1
    row_window = Window.partitionBy(key, "span").orderBy(*order).rowsBetween(*frame)
    bucket_window = Window.partitionBy(key).orderBy("span").rowsBetween(*frame)

    offset_exprs = {
        f"carried_{name}": F.expr(f"{agg_func}({name})").over(bucket_window)
        for name in value_exprs
    }
    bucket_totals = bucketed.groupBy(key, "span").agg(
        *(agg.alias(name) for name, agg in agg_exprs.items())
    )
    offsets = (
        bucket_totals.withColumns(offset_exprs)
        .drop(*value_exprs)
        .dropna("all", subset=list(offset_exprs))
    )
    local_prefixes = bucketed.withColumns(
        {name: agg.over(row_window) for name, agg in agg_exprs.items()}
    )
    joined = local_prefixes.join(never_broadcast(offsets), [key, "span"], "left")
    merge_exprs = {
        name: F.expr(_COMBINE_TEMPLATES[agg_func].format(name, f"carried_{name}"))
        for name in value_exprs
    }
    return joined.withColumns(merge_exprs).drop("span", *offset_exprs)
