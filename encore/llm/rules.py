"""A decision list that rejects documents, learned from labelled statistics.

Sequential covering: grow a conjunction of thresholds that picks out rejected documents, prune it on
rows it was not grown on, keep it if it is precise there, take away what it covers, and start again. The
list is applied as one conditional Spark expression.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, functions as F

from encore.llm.statistics import FEATURES, feature

#: A rule must be this precise on the rows it is pruned on, so that good documents stay.
PRECISION = 0.9
MAX_RULES = 12
MAX_CONDITIONS = 4
#: Deals rows to growing (two thirds) and pruning, in the same way each time.
SEED = 5
#: Thresholds tried per feature, at even shares of the values.
THRESHOLDS = 64


@dataclass(frozen=True)
class Condition:
    """A feature compared with a threshold."""

    feature: str
    above: bool
    threshold: float

    def holds(self, values: np.ndarray) -> np.ndarray:
        column = values[:, list(FEATURES).index(self.feature)]
        return column > self.threshold if self.above else column <= self.threshold

    def column(self) -> Column:
        value = feature(self.feature)
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


def _covers(rule: list[Condition], values: np.ndarray) -> np.ndarray:
    return np.logical_and.reduce([c.holds(values) for c in rule]) if rule else np.ones(len(values), bool)


def candidate_conditions(values: np.ndarray) -> list[Condition]:
    """Conditions at even shares of each feature's distinct values, halfway to the next value."""
    out = []
    for k, name in enumerate(FEATURES):
        distinct = np.unique(values[:, k])
        at = np.unique(np.linspace(0, len(distinct) - 2, THRESHOLDS).astype(int)) if len(distinct) > 1 else []
        for cut in (distinct[i] + (distinct[i + 1] - distinct[i]) / 2 for i in at):
            out += [Condition(name, above, float(cut)) for above in (True, False)]
    return out


def _grow(values: np.ndarray, bad: np.ndarray) -> list[Condition]:
    """Add the condition of the highest information gain until only bad rows are covered."""
    rule: list[Condition] = []
    options = candidate_conditions(values)
    held = np.array([c.holds(values) for c in options]).reshape(len(options), len(values))
    inside = np.ones(len(values), bool)
    while len(rule) < MAX_CONDITIONS and (inside & ~bad).any():
        p, n = (inside & bad).sum(), (inside & ~bad).sum()
        ps, ns = held @ (inside & bad).astype(np.float32), held @ (inside & ~bad).astype(np.float32)
        gain = np.where(ps > 0, ps * (np.log2(np.maximum(ps, 1) / np.maximum(ps + ns, 1)) - np.log2(p / (p + n))), 0)
        if not len(gain) or gain.max() <= 1e-9:
            break
        best = int(gain.argmax())
        rule.append(options[best])
        inside &= held[best]
    return rule


def _prune(rule: list[Condition], values: np.ndarray, bad: np.ndarray) -> list[Condition]:
    """Drop last conditions where that doesn't lower the rule's worth on other rows."""

    def worth(size: int) -> float:
        inside = _covers(rule[:size], values)
        return ((inside & bad).sum() - (inside & ~bad).sum()) / max(1, inside.sum())

    return rule[: max(range(len(rule), 0, -1), key=worth)] if rule else rule


def learn_rules(values: np.ndarray, labels: np.ndarray) -> list[list[Condition]]:
    """An ordered list of rules that tell rejected rows (label 0); empty if none is precise enough."""
    bad = labels == 0
    rules: list[list[Condition]] = []
    place = np.random.default_rng(SEED).permutation(len(values))
    while len(rules) < MAX_RULES and bad.any():
        growing = place % 3 != 2
        rule = _prune(_grow(values[growing], bad[growing]), values[~growing], bad[~growing])
        inside = _covers(rule, values)
        tested = inside & ~growing
        if not rule or (tested & bad).sum() < max(1, PRECISION * tested.sum()):
            break
        rules.append(rule)
        values, bad, place = values[~inside], bad[~inside], place[~inside]
    return rules


def keeps(rules: list[list[Condition]]) -> Column:
    """Whether a document with these statistics stays: false at the first rule that holds, else true."""
    verdict = None
    for rule in rules:
        holds = rule[0].column()
        for condition in rule[1:]:
            holds = holds & condition.column()
        verdict = F.when(holds, False) if verdict is None else verdict.when(holds, False)
    return F.lit(True) if verdict is None else verdict.otherwise(True)
