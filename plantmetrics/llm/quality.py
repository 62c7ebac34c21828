"""Quality classifier: a sparse ensemble of rules over text statistics.

Shallow trees are grown on statistics of labelled texts. Every path from a root to
a node is a rule, a conjunction of thresholds. A logistic regression with an L1
penalty keeps the few rules that matter, and the result is compiled into one
column expression, so texts are scored without leaving the JVM.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass, field

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantmetrics.session import allow_checkpoints

#: Labelled texts that a classifier is fitted on at most, an even sample by hashed id.
SAMPLE = 20_000

Rule = tuple[tuple[str, bool, float], ...]  # statistic, whether it is above, threshold


def text_statistics(text: Column) -> dict[str, Column]:
    """Statistics of a whole text as double columns; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    chars = F.greatest(F.length(text), F.lit(1))
    words = F.greatest(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(1))
    lines = F.split(text, "\n")

    def share(pattern: str) -> Column:
        return 1 - F.length(F.regexp_replace(text, pattern, "")) / chars

    return {
        "log_chars": F.log(chars.cast("double")),
        "chars_per_word": chars / words,
        "words_per_line": words / F.size(lines),
        "distinct_lines": F.size(F.array_distinct(lines)) / F.size(lines),
        "distinct_words": F.size(F.array_distinct(F.split(text, " "))) / words,
        "capitals": share(r"\p{Lu}+"),
        "digits": share(r"\p{N}+"),
        "stops": share(r"[.,;:?]+"),
        "symbols": share(r"[^\p{L}\p{M}\p{N}\s.,;:?]+"),
    }


@dataclass
class RuleScore:
    """Weighted rules; ``score`` gives the probability of label 1 for a text column."""

    intercept: float = 0.0
    weights: dict[Rule, float] = field(default_factory=dict)

    def score(self, text: Column) -> Column:
        def total(statistics: Column) -> Column:
            logit = F.lit(self.intercept)
            for rule, weight in self.weights.items():
                logit = logit + F.when(holds(rule, statistics), F.lit(weight)).otherwise(F.lit(0.0))
            return 1 / (1 + F.exp(-logit))

        # A lambda's argument is computed once, however often the rules use it.
        statistics = F.struct(*[column.cast("double").alias(name) for name, column in text_statistics(text).items()])
        return F.element_at(F.transform(F.array(statistics), total), 1)


def holds(rule: Rule, statistics: Column) -> Column:
    """Whether all conditions of a rule hold."""
    held = F.lit(True)
    for name, above, threshold in rule:
        held = held & (statistics[name] > threshold if above else statistics[name] <= threshold)
    return held


def rules_of(forest_text: str, names: list[str]) -> list[Rule]:
    """Every path from a root to a node below it, from the printed form of a tree ensemble."""
    rules: dict[Rule, None] = {}
    path: list[tuple[str, bool, float]] = []
    for line in forest_text.splitlines():
        if condition := re.match(r"(\s*)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            indent, feature, sign, threshold = condition.groups()
            depth = (len(indent) - first_indent) if path else 0
            if not path:
                first_indent = len(indent)
            path = path[:depth] + [(names[int(feature)], sign == ">", float(threshold))]
            rules[tuple(sorted(path))] = None
        elif "Tree " in line:
            path = []
    return list(rules)


def fit_rules(labelled: DataFrame, label: str, trees: int = 20, depth: int = 3, penalty: float = 0.002) -> RuleScore:
    """Fits the ensemble on rows of ``text`` and a 0/1 ``label``. Without both labels every score is the label's share."""
    statistics = text_statistics(F.col("text"))
    names = list(statistics)
    allow_checkpoints(labelled.sparkSession)
    rows = labelled.select(F.col(label).cast("double").alias("label"),
                           *[column.cast("double").alias(name) for name, column in statistics.items()]).checkpoint()
    count, ones = rows.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if ones in (0, count):
        share = (ones + 0.5) / (count + 1)
        return RuleScore(math.log(share / (1 - share)))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=7, featureSubsetStrategy="onethird", subsamplingRate=0.5)
    grown = forest.fit(VectorAssembler(inputCols=names, outputCol="features").transform(rows))
    rules = rules_of(grown.toDebugString, names)
    here = F.struct(*names)
    held = rows.select("label", *[holds(rule, here).cast("double").alias(f"rule_{i}") for i, rule in enumerate(rules)])
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=60)
    fitted = lasso.fit(VectorAssembler(inputCols=held.columns[1:], outputCol="features").transform(held).select("label", "features"))
    kept = {rule: float(weight) for rule, weight in zip(rules, fitted.coefficients.toArray()) if weight}
    return RuleScore(float(fitted.intercept), kept)


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, most: int = SAMPLE) -> DataFrame:
    """``text`` and ``label`` of at most ``most`` labelled documents for fitting.

    Documents whose ``crc32`` of the id leaves 0 when divided by 5 are held out.
    Null labels are skipped.
    """
    chosen = (labels.where(F.col(label).isNotNull() & ~held_out(F.col("doc_id"))).select("doc_id", label)
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # at most `most` rows of two numbers


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from fitting, to measure on."""
    return F.crc32(doc_id.cast("string")) % 5 == 0
