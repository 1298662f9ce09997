"""Text quality by a sparse rule ensemble over plain statistics.

Shallow trees are grown on statistics of labelled texts. Every path from a root
to a node becomes a rule, a conjunction of thresholds; a lasso logistic regression
keeps the few rules that matter, and those are compiled into one Spark expression.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.mixing import word_count
from shoplens.llm.samples import hash_sample
from shoplens.sources.tables import written

# Labelled texts the model is fitted on at most, chosen by a hash of their id.
TRAINING_ROWS = 20_000
# What the statistics count, per character of the text, as patterns of runs.
RUNS = {
    "capitals": r"\p{Lu}{2,}",
    "symbols": r"[^\p{L}\p{N}\s.,;:'\"()?-]+",
    "digits": r"\p{N}+",
    "repeated_words": r"(?<!\S)(\S++)\s++(?=\1(?!\S))",
}
STATISTICS = ("characters", "word_length", "line_length", "sentence_length", *RUNS)


@dataclass(frozen=True)
class Rule:
    """A conjunction of thresholds: (statistic, is it above?, threshold), and its weight."""

    terms: tuple[tuple[str, bool, float], ...]
    weight: float = 0.0

    def holds(self) -> Column:
        out = F.lit(True)
        for name, above, threshold in self.terms:
            out = out & (F.col(name) > threshold if above else F.col(name) <= threshold)
        return out


@dataclass(frozen=True)
class RuleModel:
    rules: tuple[Rule, ...]
    intercept: float

    def score(self) -> Column:
        """Probability of good quality, from the columns that ``text_statistics`` gives."""
        total = F.lit(self.intercept)
        for rule in self.rules:
            total = total + F.when(rule.holds(), rule.weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def text_statistics(text: Column) -> list[Column]:
    """``STATISTICS`` of a text; all zero for null and empty texts."""
    text = F.coalesce(text, F.lit(""))
    n = F.greatest(F.length(text), F.lit(1)).cast("double")

    def removed(pattern: str) -> Column:
        return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))

    def pieces(mark: str) -> Column:
        return 1 + F.length(text) - F.length(F.replace(text, F.lit(mark), F.lit("")))

    return [
        F.length(text).cast("double").alias("characters"),
        (F.length(text) / F.greatest(word_count(text), F.lit(1))).alias("word_length"),
        (F.length(text) / pieces("\n")).alias("line_length"),
        (F.length(text) / pieces(".")).alias("sentence_length"),
        *[(removed(pattern) / n).alias(name) for name, pattern in RUNS.items()],
    ]


def _tree_rules(node, terms: tuple = ()) -> list[Rule]:
    """One rule for every path from the root to a node below it."""
    found = [Rule(terms)] if terms else []
    if node.subtreeDepth() > 0:
        name, threshold = STATISTICS[node.split().featureIndex()], node.split().threshold()
        found += _tree_rules(node.leftChild(), (*terms, (name, False, threshold)))
        found += _tree_rules(node.rightChild(), (*terms, (name, True, threshold)))
    return found


def train_rule_model(labelled: DataFrame, trees: int = 12, depth: int = 3, lasso: float = 0.002) -> RuleModel:
    """Fit the ensemble on statistics with a ``label`` of 0 or 1 (null: ignored).

    If all examples have one label, every text gets it. Without any example nothing
    speaks against a text, and all score as good.
    """
    rows = labelled.where("label is not null").select(F.col("label").cast("double").alias("label"), *STATISTICS)
    n, good = rows.select(F.count("*"), F.sum("label")).first()
    if not n or good in (0, n):
        return RuleModel((), -12.0 if good == 0 else 12.0)
    features = VectorAssembler(inputCols=list(STATISTICS), outputCol="features").transform(rows)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, featureSubsetStrategy="0.5", seed=1).fit(features)
    rules = list(dict.fromkeys(r for tree in forest.trees for r in _tree_rules(tree._java_obj.rootNode())))
    held = rows.select("label", array_to_vector(F.array(*[r.holds().cast("double") for r in rules])).alias("features"))
    fit = LogisticRegression(regParam=lasso, elasticNetParam=1.0, maxIter=100, standardization=False).fit(held)
    weights = zip(rules, fit.coefficients.toArray().tolist(), strict=True)
    return RuleModel(tuple(Rule(r.terms, w) for r, w in weights if w), float(fit.intercept))


def score_quality(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """Quality score of every document, learned from the labelled ones.

    ``docs`` needs doc_id and text; ``labels`` has doc_id and ``label`` (1: good)
    for those to learn from. Only statistics of the text enter the score. Returns
    doc_id and score (0 to 1, higher is better), one row per row of ``docs``, null
    and empty texts included. ``training_rows`` bounds the rows the model is fitted
    on, chosen by a hash of their id.
    """
    counted = written(docs.select("doc_id", *text_statistics(F.col("text"))), "text-statistics")
    known = labels.where("label is not null").select("doc_id", "label")
    chosen = hash_sample(known, F.xxhash64("doc_id"), training_rows)
    examples = written(counted.join(F.broadcast(chosen), "doc_id"), "quality-examples")
    return counted.select("doc_id", train_rule_model(examples).score().alias("score"))


def without_low_quality(docs: DataFrame, labels: DataFrame, threshold: float) -> DataFrame:
    """``docs`` without those that score below ``threshold``; rows without a doc_id are kept."""
    rejected = score_quality(docs, labels).where(F.col("score") < threshold).select("doc_id").distinct()
    return docs.join(rejected, "doc_id", "left_anti").select(*docs.columns)
