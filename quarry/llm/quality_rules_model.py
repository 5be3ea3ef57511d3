"""Quality classifier: a sparse ensemble of rules over text statistics.

Shallow trees are grown on labelled documents, and every path in them becomes a rule, a conjunction
of thresholds on statistics. A lasso-penalised logistic regression keeps the few rules that matter.
The result compiles to one Spark column expression, so scoring a corpus needs no Python.

Statistics come from the text alone. A null text counts as empty; empty texts are scored too.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.line_rules import with_value, words_of
from quarry.session import run_folder

#: At most this many labelled rows are used for fitting, chosen by a hash of the text statistics.
MAX_TRAINING_ROWS = 20_000
TREES = 12
DEPTH = 3
LASSO = 0.003

STATISTICS = (
    "n_words", "word_length", "distinct_share", "symbols_per_word", "bars_per_word", "shouts_per_word",
    "capitals_share", "stops_per_word", "digits_share",
)


def text_statistics(text: Column) -> Column:
    """The statistics of a text as an array of doubles in the order of ``STATISTICS``."""
    whole = F.coalesce(text, F.lit(""))

    def count(pattern: str) -> Column:
        return F.regexp_count(whole, F.lit(pattern)).cast("double")

    chars = F.greatest(F.length(whole), F.lit(1))
    return with_value(
        with_value(words_of(whole), lambda w: F.struct(
            F.size(w).cast("double").alias("n"), F.size(F.array_distinct(w)).alias("distinct"))),
        lambda w: with_value(F.greatest(w["n"], F.lit(1.0)), lambda n: F.array(
            w["n"], chars / n, w["distinct"] / n, count("[#*$%&<>]") / n, count("\\|") / n, count("!") / n,
            count("[A-Z]") / chars, count("[.]") / n, count("[0-9]") / chars,
        )),
    )


@dataclass(frozen=True)
class Rule:
    """``conditions`` (statistic, "<=" or ">", threshold) that must all hold, and the rule's weight."""

    conditions: tuple[tuple[int, str, float], ...]
    weight: float = 0.0

    def column(self, statistics: Column) -> Column:
        held = F.lit(True)
        for index, side, threshold in self.conditions:
            value = F.get(statistics, F.lit(index))
            held = held & ((value <= threshold) if side == "<=" else (value > threshold))
        return held.cast("double")

    def __str__(self) -> str:
        return " and ".join(f"{STATISTICS[i]} {side} {threshold:.4g}" for i, side, threshold in self.conditions)


@dataclass(frozen=True)
class RuleModel:
    rules: tuple[Rule, ...]
    intercept: float

    def score(self, statistics: Column) -> Column:
        """Probability of label 1."""
        total = F.lit(self.intercept)
        for rule in self.rules:
            total = total + F.lit(rule.weight) * rule.column(statistics)
        return 1 / (1 + F.exp(-total))


def tree_paths(description: str) -> set[tuple[tuple[int, str, float], ...]]:
    """All paths of a tree from Spark's description of it, one condition a line, indented by depth."""
    paths, above = set(), []
    for indent, index, side, threshold in re.findall(r"( *)(?:If|Else) \(feature (\d+) (<=|>) ([-\d.E]+)\)", description):
        above = [c for c in above if c[0] < len(indent)] + [(len(indent), (int(index), side, float(threshold)))]
        paths.add(tuple(sorted({c for _, c in above})))
    return paths


def fit_rules(labelled: DataFrame, text: str = "text", label: str = "quality", max_rows: int = MAX_TRAINING_ROWS,
              trees: int = TREES, depth: int = DEPTH, lasso: float = LASSO, seed: int = 42) -> RuleModel:
    """Fit on the rows of ``labelled`` whose label is 0 or 1; others are ignored.

    Without rows of both labels there is nothing to tell apart: the model has no rules and scores
    every text by the share of label 1 (0.5 without any rows).
    """
    spark, folder = labelled.sparkSession, run_folder(labelled.sparkSession, "quality-training")
    rows = labelled.where(F.col(label).isin(0, 1)).select(
        text_statistics(F.col(text)).alias("statistics"), F.col(label).cast("double").alias("label"))
    rows.orderBy(F.xxhash64(F.lit(seed), "statistics", "label")).limit(max_rows).coalesce(4).write.parquet(folder)
    sample = spark.read.parquet(folder)
    total, positive = sample.agg(F.count("*"), F.sum("label")).first()
    if not total or positive in (0, total):
        share = positive / total if total else 0.5
        return RuleModel((), 0.0 if share == 0.5 else 10.0 if share else -10.0)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, featuresCol="features").fit(
        sample.select("label", array_to_vector("statistics").alias("features")))
    rules = [Rule(p) for p in sorted(set().union(*(tree_paths(t.toDebugString) for t in forest.trees)))]
    if not rules:
        return RuleModel((), 0.0)
    held = F.array(*[r.column(F.col("statistics")) for r in rules])
    fitted = LogisticRegression(regParam=lasso, elasticNetParam=1.0, maxIter=60).fit(
        sample.select("label", array_to_vector(held).alias("features")))
    weighted = [Rule(r.conditions, float(w)) for r, w in zip(rules, fitted.coefficients) if w]
    return RuleModel(tuple(weighted), float(fitted.intercept))


def score_documents(docs: DataFrame, model: RuleModel, text: str = "text", output: str = "score") -> DataFrame:
    """``docs`` with the probability of good quality, 0 to 1, in column ``output``."""
    staged = docs.withColumn("__statistics", text_statistics(F.col(text)))
    return staged.withColumn(output, model.score(F.col("__statistics"))).drop("__statistics")
