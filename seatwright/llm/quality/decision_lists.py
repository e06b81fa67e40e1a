"""Readable rules for rejecting texts, learned by sequential covering (Cohen, 1995).

One rule after another is grown on two thirds of the labelled rows that no earlier rule covers, and
pruned on the other third. Each step is one aggregation over all those rows, which returns a
histogram with at most 101 values per statistic. Only built-in functions touch the data.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate, groupby, pairwise
from math import log2
from operator import and_, attrgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatwright.llm.quality.statistics import PERCENT_METRICS, percent_metric
from seatwright.llm.support.documents import select_unambiguous_labels
from seatwright.sources.scratch import materialize, scratch_scope

# The rules that head every list, whatever the labels say.
BASE_RULES = ("n_words < 50", "100 * n_repeat_words > 50 * n_words")


@dataclass(frozen=True)
class Condition:
    """That one of the ``SHARES`` is above a threshold, or that it is not."""

    statistic: str
    is_above: bool
    threshold: int

    def holds(self) -> Column:
        """The condition on a table with statistics."""
        above = percent_metric(self.statistic) > self.threshold
        return above if self.is_above else ~above

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.is_above else '<='} {self.threshold}"


def _combine_conditions(conditions: Sequence[Condition]) -> Column:
    return reduce(and_, (condition.holds() for condition in conditions), F.lit(True))


@dataclass(frozen=True)
class DecisionList:
    """Conjunctions in order. A text that meets one, or one of the ``BASE_RULES``, is rejected."""

    rules: tuple[tuple[Condition, ...], ...] = ()

    def first_match(self) -> Column:
        """One conditional expression for the wording of the first rule that applies, else null."""
        cases = [(rule, F.expr(rule)) for rule in BASE_RULES]
        cases += [
            (" AND ".join(map(str, rule)), _combine_conditions(rule))
            for rule in self.rules
        ]
        (wording, applies), *others = cases
        verdict = F.when(applies, wording)
        for wording, applies in others:
            verdict = verdict.when(applies, wording)
        return verdict

    def apply(self, statistics: DataFrame) -> DataFrame:
        """Add ``base_failed``, ``rejected_by`` and ``kept`` to a table with statistics."""
        return statistics.withColumns(
            {
                "base_failed": F.expr(" OR ".join(BASE_RULES)),
                "rejected_by": self.first_match(),
                "kept": self.first_match().isNull(),
            }
        )


class _Coverage(NamedTuple):
    """How many bad and good rows a rule covers, among those for growing and those held back."""

    bad: int
    good: int
    held_bad: int
    held_good: int

    def combined(self, other: _Coverage, sign: int = 1) -> _Coverage:
        """The sum of two coverages, or their difference."""
        return _Coverage(*(ours + sign * theirs for ours, theirs in zip(self, other)))

    def gain_over(self, wider: _Coverage) -> float:
        """The information gain of FOIL."""
        if not self.bad:
            return 0.0
        precision, before = (c.bad / (c.bad + c.good) for c in (self, wider))
        return self.bad * log2(precision / before)

    def worth(self) -> int:
        """How many more held-back rows are right with the rule than without it."""
        return self.held_bad - self.held_good


def _candidate_conditions(
    examples: DataFrame,
) -> Iterator[tuple[float, Condition, _Coverage]]:
    """Every condition that splits the examples, halfway between two values, with its gain."""
    values = examples.select(
        "label",
        "is_held",
        *(percent_metric(name).alias(name) for name in PERCENT_METRICS),
    )
    counts = [
        F.count_if(F.expr(f"is_held = {is_held} AND label = {label}"))
        for is_held in (False, True)
        for label in (0, 1)
    ]
    long = values.unpivot(
        ["label", "is_held"], list(PERCENT_METRICS), "statistic", "value"
    )
    histogram = sorted(long.groupBy("statistic", "value").agg(*counts).collect())
    for statistic, rows in groupby(histogram, attrgetter("statistic")):
        rows = list(rows)
        running = list(
            accumulate((_Coverage(*row[2:]) for row in rows), _Coverage.combined)
        )
        for (lower, upper), below in zip(pairwise(rows), running):
            threshold = (lower.value + upper.value) // 2
            for is_above, covered in (
                (True, running[-1].combined(below, -1)),
                (False, below),
            ):
                condition = Condition(statistic, is_above, threshold)
                yield covered.gain_over(running[-1]), condition, covered


def _learn_rule(examples: DataFrame, min_support: int) -> tuple[Condition, ...]:
    """Add conditions while they gain, then keep the start that does best on held-back rows."""
    conditions, coverages = [], []
    while not coverages or coverages[-1].good:
        options = _candidate_conditions(
            examples.filter(_combine_conditions(conditions))
        )
        useful = [
            option
            for option in options
            if option[0] > 0 and option[2].bad >= min_support
        ]
        if not useful:
            break
        _, condition, coverage = max(useful, key=lambda option: option[0])
        conditions.append(condition)
        coverages.append(coverage)
    worths = [0, *(coverage.worth() for coverage in coverages)]
    return tuple(conditions[: worths.index(max(worths))])


def learn_decision_list(
    statistics: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    min_support: int = 3,
) -> DecisionList:
    """Learn rules for the rows labelled 0 that the base rules let through.

    ``statistics`` is the result of ``with_statistics``, and ``labels`` has ``doc_id`` and a column
    with 1 for good and 0 for bad. A rule must cover ``min_support`` bad rows, and learning stops at
    the first that doesn't pay on held-back rows.

    Ids that are null, or whose label is null or contradictory, are ignored. Repeated labels count
    once and repeated documents each time. Of equally good conditions the one on the statistic that
    is first by name wins, and of equally good rules the shortest. Without examples of both kinds,
    only the base rules remain.
    """
    counts = sorted({name for pair in PERCENT_METRICS.values() for name in pair})
    examples = statistics.select("doc_id", *counts).join(
        select_unambiguous_labels(labels, label), "doc_id"
    )
    examples = examples.withColumn("is_held", F.expr("pmod(xxhash64(doc_id), 3) = 0"))
    learned = DecisionList()
    with scratch_scope(statistics.sparkSession):
        examples = materialize(examples, "examples")
        while rule := _learn_rule(
            examples.filter(learned.first_match().isNull()), min_support
        ):
            learned = DecisionList((*learned.rules, rule))
    return learned
