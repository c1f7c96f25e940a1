"""Learn an ordered list of threshold rules by sequential covering (Fürnkranz and Widmer, 1994).

Each rule is grown one condition at a time on two thirds of the examples not covered by earlier
rules, and pruned on the remaining third. Every step is one Spark aggregation over those examples.
Only a histogram of each feature, rounded to two significant digits, is collected to the driver.
"""

import functools
import itertools
import math
import operator
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    floor,
    greatest,
    lit,
    log10,
    pmod,
    rint,
    when,
    xxhash64,
)

from zonecast.plans.staging import stage


class Condition(NamedTuple):
    """A `statistic > threshold` or `statistic <= threshold` predicate. Nulls match neither."""

    statistic: str
    is_above: bool
    threshold: float

    def holds(self) -> Column:
        """Return a boolean column that is true for rows matching the condition."""
        return (col(self.statistic) > self.threshold).eqNullSafe(self.is_above)

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.is_above else '<='} {self.threshold:g}"


Rule = tuple[Condition, ...]


def _rule_predicate(rule: Rule) -> Column:
    return functools.reduce(operator.and_, map(Condition.holds, rule), lit(True))


@dataclass(frozen=True)
class DecisionList:
    """Row rejection rules, in evaluation order."""

    rules: tuple[Rule, ...]

    def first_match(self) -> Column:
        """Return each row's first matching rule as readable SQL, or null if none matches."""
        matched_rule = when(lit(False), lit(None).cast("string"))
        for rule in self.rules:
            matched_rule = matched_rule.when(
                _rule_predicate(rule), " AND ".join(map(str, rule))
            )
        return matched_rule


class _Cover(NamedTuple):
    """Counts of bad and good examples covered by a rule in the growing and holdout sets."""

    bad: int = 0
    good: int = 0
    held_bad: int = 0
    held_good: int = 0

    def gain_over(self, parent: "_Cover") -> float:
        """Return Quinlan's FOIL information gain over the more general parent rule."""
        if not self.bad:
            return 0.0
        precision, parent_precision = (
            counts.bad / (counts.bad + counts.good) for counts in (self, parent)
        )
        return self.bad * math.log(precision / parent_precision)

    def held_precision(self) -> float:
        """Return the Laplace-smoothed precision on the holdout set."""
        return (self.held_bad + 1) / (self.held_bad + self.held_good + 2)


def _round_to_two_significant_digits(value: Column) -> Column:
    step = F.pow(10, floor(log10(greatest(F.abs(value), lit(0.1)))) - 1)
    return F.round(rint(value / step) * step, 2)


def _candidate_splits(
    examples: DataFrame, feature_cols: Sequence[str]
) -> Iterator[tuple]:
    """Yield `(gain, margin, condition, coverage)` for every condition that splits the examples."""
    is_bad = col("_is_bad")
    is_holdout = col("_is_held")
    groups = (
        is_bad & ~is_holdout,
        ~is_bad & ~is_holdout,
        is_bad & is_holdout,
        ~is_bad & is_holdout,
    )
    values = examples.unpivot(
        [is_bad, is_holdout], list(feature_cols), "statistic", "value"
    ).dropna()
    histogram = sorted(
        values.groupBy("statistic", "value").agg(*map(count_if, groups)).collect()
    )
    for feature, bins in itertools.groupby(histogram, operator.itemgetter(0)):
        bins = list(bins)
        total = _Cover(*map(sum, zip(*(row[2:] for row in bins))))
        below = _Cover()
        for low, high in itertools.pairwise(bins):
            below = _Cover(*map(operator.add, below, low[2:]))
            above = _Cover(*map(operator.sub, total, below))
            threshold = round((low.value + high.value) / 2, 3)
            margin = (high.value - low.value) / (abs(high.value) + abs(low.value) + 0.1)
            for is_above, coverage in ((False, below), (True, above)):
                condition = Condition(feature, is_above, threshold)
                yield coverage.gain_over(total), margin, condition, coverage


def _learn_next_rule(
    examples: DataFrame, feature_cols: Sequence[str]
) -> tuple[Rule, _Cover]:
    """Grow a rule until no split improves it, then prune to the step with the best holdout precision."""
    rule, candidates = (), []
    while True:
        best_split = max(
            _candidate_splits(examples.filter(_rule_predicate(rule)), feature_cols),
            default=None,
        )
        if best_split is None or best_split[0] <= 0:
            break
        *_, condition, coverage = best_split
        rule = (
            *(existing for existing in rule if existing[:2] != condition[:2]),
            condition,
        )
        candidates.append((rule, coverage))
        if not coverage.good:
            break
    return max(
        candidates,
        key=lambda candidate: candidate[1].held_precision(),
        default=((), _Cover()),
    )


def learn_decision_list(
    df: DataFrame,
    feature_cols: Sequence[str],
    is_bad: Column,
    min_precision: float = 0.8,
    min_support: float = 0.001,
) -> DecisionList:
    """Learn rules on the numeric `feature_cols` that reject bad rows. Unlabelled rows are ignored.

    Training stops at the first rule that fails on the holdout set, falls below `min_precision`, or
    rejects fewer than `max(3, min_support * labelled row count)` bad rows. Without any labels, the
    decision list is empty.
    """
    examples = df.filter(is_bad.isNotNull()).select(
        *(
            _round_to_two_significant_digits(col(name)).alias(name)
            for name in feature_cols
        ),
        is_bad.alias("_is_bad"),
        # Split by feature hash so duplicates can't leak between the growing and holdout sets.
        (pmod(xxhash64(*feature_cols), 3) == 0).alias("_is_held"),
    )
    examples = stage(examples.hint("rebalance"))
    min_coverage = max(3, min_support * examples.count())
    rules = []
    while True:
        rule, coverage = _learn_next_rule(examples, feature_cols)
        n_bad = coverage.bad + coverage.held_bad
        if (
            n_bad < max(min_coverage, min_precision * sum(coverage))
            or coverage.held_precision() < 0.5
        ):
            return DecisionList(tuple(rules))
        rules.append(rule)
        examples = examples.filter(~_rule_predicate(rule))
