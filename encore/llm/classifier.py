"""A quality score from an ensemble of rules over text statistics.

Each path through a small forest is a conjunction of thresholds. A logistic regression with an L1 penalty
weighs these rules and drops most of them; the rest become one Spark expression.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, SparkSession, functions as F

from encore.llm.rules import Condition
from encore.llm.statistics import FEATURES

TREES = 20
DEPTH = 3
PENALTY = 0.002
SEED = 7


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules and a constant; their sum is the log-odds of label 1."""

    constant: float
    rules: tuple[tuple[float, tuple[Condition, ...]], ...]

    def score(self) -> Column:
        """The probability of label 1 over the columns of `text_statistics`."""
        total = F.lit(self.constant)
        for weight, rule in self.rules:
            holds = rule[0].column()
            for condition in rule[1:]:
                holds = holds & condition.column()
            total = total + F.when(holds, F.lit(weight)).otherwise(F.lit(0.0))
        return 1 / (1 + F.exp(-total))


def tree_rules(description: str) -> set[tuple[Condition, ...]]:
    """The conditions on the way to each node of a tree, from Spark's description of it."""
    names, path, out = list(FEATURES), [], set()
    for line in description.splitlines():
        found = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if found:
            del path[len(found[1]) - 2 :]
            path.append(Condition(names[int(found[2])], found[3] == ">", float(found[4])))
            out.add(tuple(sorted(set(path), key=str)))
    return out


def fit_rules(spark: SparkSession, values: np.ndarray, labels: np.ndarray) -> RuleEnsemble:
    """Fit the ensemble to features and 0/1 labels; where only one label occurs, the score is that label's share.

    Without any labels every score is 0.5.
    """
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    constant = float(np.log(share / (1 - share)))
    if len(np.unique(labels)) < 2:
        return RuleEnsemble(constant, ())

    def frame(columns: np.ndarray):
        rows = [(float(y), Vectors.dense(x)) for y, x in zip(labels, columns)]
        return spark.createDataFrame(rows, ["label", "features"]).coalesce(2).cache()

    data = frame(values)
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=SEED, featureSubsetStrategy="onethird").fit(data)
    data.unpersist()
    rules = sorted(set().union(*(tree_rules(tree.toDebugString) for tree in forest.trees)), key=str)
    if not rules:
        return RuleEnsemble(constant, ())
    held = np.column_stack([np.logical_and.reduce([c.holds(values) for c in rule]) for rule in rules])
    data = frame(held.astype(float))
    model = LogisticRegression(elasticNetParam=1.0, regParam=PENALTY, standardization=False, maxIter=60).fit(data)
    data.unpersist()
    kept = [(float(w), rule) for w, rule in zip(model.coefficients, rules) if abs(w) > 1e-6]
    return RuleEnsemble(float(model.intercept), tuple(kept))
