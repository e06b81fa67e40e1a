"""Column expressions for conditional labels and nested records."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_matching_label(
    conditions: Mapping[str, str], otherwise: str | None = None
) -> Column:
    """Return the first label whose SQL condition is true, or ``otherwise`` if none match."""
    cases = " ".join(
        f"WHEN {condition} THEN '{label}'" for label, condition in conditions.items()
    )
    fallback = "NULL" if otherwise is None else f"'{otherwise}'"
    return F.expr(f"CASE {cases} ELSE {fallback} END")


def collect_sorted_list(
    value_expr: str, order_by: Sequence[str], where: str = "true"
) -> Column:
    """Aggregate ``value_expr`` into an array sorted by the ``order_by`` SQL expressions.

    Returns an empty array, never null, if no row matches ``where``. Each array is built in one
    task, so use this only for groups bounded by ballot size, such as a district's nominees.
    """
    entries = f"collect_list(struct({', '.join(order_by)}, {value_expr} AS value)) FILTER (WHERE {where})"
    return F.expr(f"sort_array({entries}).value")
