"""An interpretable rule-based quality classifier (RuleFit; Friedman and Popescu, 2008).

Shallow trees are trained on text statistics, and every root-to-node path is a candidate rule. Lasso
logistic regression selects the useful rules, which are compiled into a single column expression.
Training collects only a bounded sample's statistics to the driver, about 130 bytes per document.
"""

import math
import operator
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, lit, struct

from riskloom.llm.documents import sample_labelled_documents, text_or_empty
from riskloom.llm.logistic import fit_logistic
from riskloom.llm.text_statistics import STATISTICS, text_statistics

_COMPARISONS = {"<=": operator.le, ">": operator.gt}
_STATISTICS_PER_SPLIT = 5
_LASSO_STEPS = 4_000


@dataclass(frozen=True, order=True)
class Rule:
    """A conjunction of conditions, each a feature, an operator (``<=``, ``>``) and a threshold."""

    conditions: tuple[tuple[str, str, float], ...] = ()

    def holds(self, statistics: Column | np.ndarray) -> Column | np.ndarray:
        """Evaluate the rule on a struct column or record array of statistics."""
        predicates = (
            _COMPARISONS[op](statistics[feature], threshold)
            for feature, op, threshold in self.conditions
        )
        return reduce(operator.and_, predicates)

    def narrowed(self, feature: str, op: str, threshold: float) -> "Rule":
        """Return a copy with the condition added, replacing any on the same feature and operator."""
        other_conditions = (
            cond for cond in self.conditions if cond[:2] != (feature, op)
        )
        return Rule(tuple(sorted([*other_conditions, (feature, op, threshold)])))


@dataclass(frozen=True)
class RuleEnsemble:
    """A model of the log-odds of good quality: the intercept plus the weights of matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def probability(self) -> Column:
        """Return the predicted probability as an expression over the ``statistics`` struct."""
        statistics = col("statistics")
        terms = (
            rule.holds(statistics).cast("double") * w
            for rule, w in self.weights.items()
        )
        return 1 / (1 + exp(-reduce(operator.add, terms, lit(self.intercept))))


def fit_rule_ensemble(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_training_rows: int = 20_000,
    n_trees: int = 40,
    max_depth: int = 4,
    l1_penalty: float = 0.001,
    seed: int = 0,
) -> RuleEnsemble:
    """Fit a model of ``label_col`` (1 for good) on at most ``max_training_rows`` labelled texts.

    Null labels and ids with conflicting labels are ignored. If either class is missing or all
    features are constant, the model has no rules and predicts the smoothed positive rate for
    every text, or 0.5 if there are no labels.
    """
    sample = (
        sample_labelled_documents(docs, labels, label_col, max_training_rows)
        .select("doc_id", "label", text_statistics(col("text")).alias("statistics"))
        .select("doc_id", "label", "statistics.*")
        .toArrow()
        .sort_by("doc_id")
    )
    examples = np.rec.fromarrays(sample.columns[1:], names=sample.column_names[1:])
    n_positive = int(examples["label"].sum())
    rng = np.random.default_rng(seed)
    bootstraps = (rng.choice(examples, len(examples)) for _ in range(n_trees))
    candidate_rules = {
        rule
        for bootstrap in bootstraps
        for rule in generate_tree_rules(bootstrap, max_depth, rng)
    }
    if not candidate_rules:
        return RuleEnsemble(
            math.log((n_positive + 1) / (len(examples) - n_positive + 1)), {}
        )

    # Deduplicate rules that match the same examples, keeping the shortest.
    longest_first = sorted(
        candidate_rules, key=lambda rule: (-len(rule.conditions), rule)
    )
    rules = list(
        {rule.holds(examples).tobytes(): rule for rule in longest_first}.values()
    )
    indicators = np.column_stack([rule.holds(examples) for rule in rules])
    intercept, weights = fit_logistic(
        indicators, examples["label"], l1_penalty, steps=_LASSO_STEPS
    )
    return RuleEnsemble(
        intercept.item(), {rule: w.item() for rule, w in zip(rules, weights) if w}
    )


def score_quality(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Return each row's ``doc_id`` and a ``score`` from 0 to 1 based only on its text.

    Null text is scored as empty text, for which all statistics are 0.
    """
    features_df = docs.select(
        "doc_id", text_statistics(text_or_empty()).alias("statistics")
    )
    return features_df.select("doc_id", model.probability().alias("score"))


def drop_low_quality(
    docs: DataFrame, model: RuleEnsemble, min_score: float = 0.5
) -> DataFrame:
    """Keep the rows whose ``score_quality`` score is at least ``min_score``."""
    features_df = docs.select(
        struct("*").alias("row"), text_statistics(text_or_empty()).alias("statistics")
    )
    return features_df.filter(model.probability() >= min_score).select("row.*")


def generate_tree_rules(
    examples: np.ndarray,
    max_depth: int,
    rng: np.random.Generator,
    parent_rule: Rule = Rule(),
) -> Iterator[Rule]:
    """Grow one random forest tree and yield the decision rule for each non-root node."""
    if max_depth == 0 or len(np.unique(examples["label"])) < 2:
        return
    features = rng.choice(STATISTICS, _STATISTICS_PER_SPLIT, replace=False).tolist()
    splits = [
        split for feature in features if (split := _find_best_split(examples, feature))
    ]
    if not splits:
        return
    _, feature, threshold = max(splits)
    for op in _COMPARISONS:
        rule = parent_rule.narrowed(feature, op, threshold)
        yield rule
        yield from generate_tree_rules(
            examples[rule.holds(examples)], max_depth - 1, rng, rule
        )


def _find_best_split(
    examples: np.ndarray, feature: str
) -> tuple[float, str, float] | None:
    """Return the best split's Gini purity, feature and threshold; None for a constant feature."""
    values, value_indices = np.unique(examples[feature], return_inverse=True)
    if len(values) < 2:
        return None
    counts, positives = (
        np.cumsum(np.bincount(value_indices, weights))
        for weights in (None, examples["label"])
    )
    purity = positives[:-1] ** 2 / counts[:-1] + (
        positives[-1] - positives[:-1]
    ) ** 2 / (counts[-1] - counts[:-1])
    best_index = purity.argmax()
    return (
        purity[best_index],
        feature,
        float(values[best_index : best_index + 2].mean()),
    )
