"""Exact arithmetic and number parsing."""

import math
import random
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import functions as F

from seatwright.functions.arithmetic import (
    exact_ratio_sort_key,
    divide_half_up,
    percent,
    swing,
)
from seatwright.functions.text import parse_number
from tests.country import MALFORMED_NUMBERS


def evaluate(spark, column, **inputs):
    return [
        row[0]
        for row in spark.createDataFrame(pa.table(inputs)).select(column).collect()
    ]


def to_rounded_percent(value: Fraction) -> float:
    return math.copysign(math.floor(abs(value) * 1000 + Fraction(1, 2)), value) / 10


def test_divide_half_up_rounds_ties_away_from_zero(spark):
    numerators = [5, -5, 7, -7, 0, 1, None]
    denominators = [2, 2, 3, 3, 9, 0, 1]
    result = evaluate(
        spark, F.expr(divide_half_up("n", "d")), n=numerators, d=denominators
    )
    assert result == [3, -3, 2, -2, 0, None, None]


def test_percent_rounds_half_up(spark):
    result = evaluate(
        spark, percent("n", "d"), n=[23, 1, 10**14], d=[80, 2000, 3 * 10**14]
    )
    assert result == [28.8, 0.1, 33.3]


def test_swing_is_exact_for_counts_whose_products_overflow(spark):
    randint = random.Random(1).randint
    cases = [
        (randint(0, n), n, randint(0, m), m)
        for n in (80, 10**13)
        for m in (16, 10**13 + 7) * 25
    ]
    inputs = dict(zip("abcd", map(list, zip(*cases))))
    expected = [
        to_rounded_percent(Fraction(a, b) - Fraction(c, d)) for a, b, c, d in cases
    ]
    assert evaluate(spark, swing(*"abcd"), **inputs) == expected


def test_exact_ratio_sort_key_orders_ratios_beyond_double_precision(spark):
    quotient = 10**15
    numerators = [quotient * 101 + 1, quotient * 99 + 1, quotient * 297 + 3]
    denominators = [101, 99, 297]
    assert numerators[0] / 101 == numerators[1] / 99
    sort_key = F.expr(exact_ratio_sort_key("n", "d"))
    lower, higher, equal = evaluate(spark, sort_key, n=numerators, d=denominators)
    assert lower < higher == equal


def test_parse_number_accepts_up_to_nine_ascii_digits_with_space_padding(spark):
    texts = ["7", " 007  ", "999999999", "", "  ", None, *MALFORMED_NUMBERS]
    expected = [7, 7, 999_999_999, 0, 0, 0, *[None] * len(MALFORMED_NUMBERS)]
    assert evaluate(spark, parse_number("text", blank=0), text=texts) == expected
