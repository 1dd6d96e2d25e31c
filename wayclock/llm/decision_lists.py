"""Decision lists: ordered rules of a few threshold conditions each, learned by sequential covering.

Each rule is grown by information gain on two thirds of the remaining examples and pruned on the other third
(Fürnkranz and Widmer, 1994; Cohen, 1995). The examples it covers are then removed. The final list compiles to
a native Spark ``CASE`` expression.
"""

import functools
import operator
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

Examples = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Condition:
    """A threshold predicate on one statistic: ``>`` if ``above`` is true, otherwise ``<=``."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, statistics: Examples | Mapping[str, Column]) -> np.ndarray | Column:
        """Evaluate the condition, returning a boolean mask for NumPy arrays or an expression for Spark columns."""
        value = statistics[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def first_matching_rule(rules: list[Rule], statistics: Mapping[str, Column]) -> Column:
    """Return a column with the description of the first matching rule, or null if no rule matches."""
    case_expr = when(lit(False), lit(""))
    for rule in rules:
        case_expr = case_expr.when(
            _covers(rule, statistics), " and ".join(map(str, rule))
        )
    return case_expr


def learn_rules(
    examples: Examples,
    labels: np.ndarray,
    min_precision: float = 0.8,
    min_support: int = 2,
    seed: int = 0,
) -> list[Rule]:
    """Learn an ordered list of rules that match the positive examples, given boolean ``labels``.

    Learning stops at the first rule that covers fewer than ``min_support`` of the remaining positives, or whose
    precision is below ``min_precision`` either overall or on the held-out pruning set.
    """
    rng, rules = np.random.default_rng(seed), []
    while labels.sum() >= min_support:
        is_holdout = np.zeros(len(labels), bool)
        for class_mask in (labels, ~labels):
            is_holdout[rng.permutation(np.flatnonzero(class_mask))[2::3]] = True
        unpruned_rule = _grow_rule(
            _select_examples(examples, ~is_holdout), labels[~is_holdout]
        )
        if not unpruned_rule:
            break
        rule = _prune_rule(
            unpruned_rule, _select_examples(examples, is_holdout), labels[is_holdout]
        )
        covered = _covers(rule, examples)
        hits = labels[covered]
        holdout_hits = labels[covered & is_holdout]
        if (
            hits.sum() < min_support
            or not len(holdout_hits)
            or min(hits.mean(), holdout_hits.mean()) < min_precision
        ):
            break
        rules.append(rule)
        examples = _select_examples(examples, ~covered)
        labels = labels[~covered]
    return rules


def _grow_rule(examples: Examples, labels: np.ndarray) -> Rule:
    """Greedily add the highest-gain condition until only positives are covered or no condition has positive gain."""
    rule = ()
    while labels.any() and not labels.all():
        splits = (
            _find_best_split(name, above, examples[name], labels)
            for name in examples
            for above in (True, False)
        )
        gain, condition = max(splits, key=operator.itemgetter(0))
        if gain <= 0:
            break
        rule += (condition,)
        covered = condition.holds(examples)
        examples, labels = _select_examples(examples, covered), labels[covered]
    return rule


def _find_best_split(
    name: str, above: bool, values: np.ndarray, labels: np.ndarray
) -> tuple[float, Condition | None]:
    """Return the best gain and its condition. The threshold is midway between adjacent values to maximise the margin."""
    unique_values, inverse = np.unique(values, return_inverse=True)
    if len(unique_values) < 2:
        return 0.0, None
    n_covered = np.cumsum(np.bincount(inverse))[:-1]
    n_positive = np.cumsum(np.bincount(inverse, labels))[:-1]
    if above:
        n_covered = len(values) - n_covered
        n_positive = labels.sum() - n_positive
    gains = n_positive * np.log2(np.maximum(n_positive, 1) / n_covered / labels.mean())
    best = gains.argmax()
    return gains[best], Condition(
        name, above, float(unique_values[best] + unique_values[best + 1]) / 2
    )


def _prune_rule(rule: Rule, examples: Examples, labels: np.ndarray) -> Rule:
    """Return the rule prefix that scores best on the held-out examples, preferring the shortest on ties."""

    def score_prefix(prefix: Rule) -> int:
        hits = labels[_covers(prefix, examples)]
        return hits.sum() - (~hits).sum()

    return max((rule[:length] for length in range(1, len(rule) + 1)), key=score_prefix)


def _covers(
    rule: Rule, statistics: Examples | Mapping[str, Column]
) -> np.ndarray | Column:
    return functools.reduce(
        operator.and_, (condition.holds(statistics) for condition in rule)
    )


def _select_examples(examples: Examples, mask: np.ndarray) -> Examples:
    return {name: values[mask] for name, values in examples.items()}
