"""Exact rounding and comparison of vote ratios.

A seat or published share can depend on rounding an exact half, which floating point gets wrong:
23 of 80 is 28.75 percent and must print as 28.8, but ``round(23 / 80 * 100, 1)`` is 28.7. These
helpers use integer arithmetic and convert to double only in the last step. Arguments are column
names or SQL expressions.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def divide_half_up(numerator: str, denominator: str) -> str:
    """Build SQL that divides and rounds to the nearest integer, with ties away from zero.

    The result is null unless the denominator is positive.
    """
    n, d = f"({numerator})", f"({denominator})"
    return f"((2 * {n} + if({n} < 0, -{d}, {d})) div if({d} > 0, 2 * {d}, NULL))"


def cast_to_wide_type(expr: str) -> str:
    """Build SQL that casts ``expr`` to a decimal wide enough for the product of two vote counts."""
    return f"cast({expr} AS decimal(38, 0))"


def percent(part: str, total: str) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded to one decimal place."""
    return F.expr(f"{divide_half_up(f'1000 * ({part})', total)} / 10")


def swing(part: str, total: str, previous_part: str, previous_total: str) -> Column:
    """Return the percentage-point change between two unrounded shares, to one decimal place."""
    numerator = f"{cast_to_wide_type(part)} * ({previous_total}) - {cast_to_wide_type(previous_part)} * ({total})"
    return percent(numerator, f"{cast_to_wide_type(total)} * ({previous_total})")


def exact_ratio_sort_key(numerator: str, denominator: str) -> str:
    """Build SQL for a (``whole``, ``rest``) struct that sorts non-negative fractions exactly.

    A single double cannot distinguish close quotients of very large counts. Splitting off the
    integer part leaves a fraction of small numbers, which compares correctly as a double as long
    as the denominator is below 2**26.
    """
    n, d = f"({numerator})", f"({denominator})"
    return f"if({d} > 0, struct({n} div {d} AS whole, {n} % {d} / {d} AS rest), NULL)"
