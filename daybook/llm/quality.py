"""A quality classifier made of rules: tree paths over text statistics, weighted by a lasso.

Shallow trees are grown on labelled documents. Every path from a root to a node is a rule, a
conjunction of thresholds. A logistic regression with an L1 penalty weighs the rules and drops most
of them. What remains is compiled to one column expression, so scoring is a projection.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from math import log
from operator import add, and_

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAINING_ROWS = 20_000  # labelled documents at most
MIN_SCORE = 0.3
TREES, DEPTH, PENALTY = 20, 3, 0.002

Condition = tuple[str, bool, float]  # statistic, true for "at most", threshold


def statistics(text: Column) -> dict[str, Column]:
    """Numbers about a whole text; a null text counts as empty, and shares of nothing are 0."""
    text = F.coalesce(text, F.lit(""))
    words, lines = F.split(text, r"\s+"), F.split(text, "\n")
    chars = F.greatest(F.length(text), F.lit(1))

    def share(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern)) / chars

    return {
        "words": F.size(words).cast("double"),
        "word_length": chars / F.size(words),
        "new_words": F.size(F.array_distinct(words)) / F.size(words),
        "new_lines": F.size(F.array_distinct(lines)) / F.size(lines),
        "symbols": share(r"[#*$%&|<>!]"),
        "capitals": share(r"\p{Lu}"),
        "digits": share("[0-9]"),
        "stops": share("[.,;:?]"),
    }


def _holds(conditions: tuple[Condition, ...]) -> Column:
    return reduce(and_, (F.col(name) <= limit if at_most else F.col(name) > limit for name, at_most, limit in conditions))


@dataclass
class Rules:
    """Weighted rules, and the log odds where none holds."""

    base: float
    weights: dict[tuple[Condition, ...], float]

    def score(self) -> Column:
        """Probability of good quality, from columns named as in statistics()."""
        odds = reduce(add, (F.when(_holds(rule), weight).otherwise(0.0) for rule, weight in self.weights.items()), F.lit(self.base))
        return 1 / (1 + F.exp(-odds))


def _paths(node, names: list[str], path: tuple[Condition, ...] = ()) -> list[tuple[Condition, ...]]:
    """Conditions that lead from the root to each node below it."""
    found = [path] if path else []
    if node.getClass().getSimpleName() == "InternalNode":
        name, limit = names[node.split().featureIndex()], node.split().threshold()
        found += _paths(node.leftChild(), names, (*path, (name, True, limit)))
        found += _paths(node.rightChild(), names, (*path, (name, False, limit)))
    return found


def learn_rules(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                rows: int = TRAINING_ROWS, seed: int = 0) -> Rules:
    """Rules that tell label 1 from label 0, from up to `rows` documents chosen by a hash of their ids.

    labels has (doc_id, label). Labels other than 0 and 1 and labels without a document are left out. With one kind of
    label, or none, there are no rules and the score is that label's smoothed share.
    """
    chosen = (labels.where("label IN (0, 1)").select(F.col("doc_id").alias("_id"), F.col("label").cast("double").alias("_label"))
              .orderBy(F.xxhash64("_id"), "_id").limit(rows))
    texts = docs.select(F.col(id_column).alias("_id"), F.col(text_column).alias("_text")).join(F.broadcast(chosen), "_id")
    measured = statistics(F.col("_text"))
    table = VectorAssembler(inputCols=list(measured), outputCol="features").transform(
        # The sample is bounded, so a few partitions hold its numbers and keep the many passes over it short.
        texts.select(F.col("_label").alias("label"), *(column.alias(name) for name, column in measured.items())).repartition(4)).cache()
    good, n = table.agg(F.sum("label"), F.count("*")).first()
    if not n or good in (0, n):
        share = ((good or 0) + 1) / (n + 2)
        return Rules(log(share / (1 - share)), {})
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=seed, featureSubsetStrategy="sqrt").fit(table)
    rules = sorted({path for tree in forest.trees for path in _paths(tree._call_java("rootNode"), list(measured))})
    held = table.select("label", *(_holds(rule).cast("double").alias(f"rule_{i}") for i, rule in enumerate(rules)))
    held = VectorAssembler(inputCols=[f"rule_{i}" for i in range(len(rules))], outputCol="features").transform(held).select("label", "features")
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=PENALTY, standardization=False, maxIter=30).fit(held)
    table.unpersist()
    return Rules(lasso.intercept, {rule: float(weight) for rule, weight in zip(rules, lasso.coefficients, strict=True) if weight})


def score_quality(docs: DataFrame, rules: Rules, text_column: str = "text") -> DataFrame:
    """docs with `score` (0 to 1) and `predicted` (1 from MIN_SCORE on) of every whole text, in place of columns so named.

    Null and empty texts are scored like any other.
    """
    measured = statistics(F.col(text_column))
    # A filter on `predicted` would be pushed below the statistics and compute them again for every rule that uses them.
    # It cannot pass the row number, which is not deterministic.
    held = docs.select(F.struct(*docs.columns).alias("_row"), F.monotonically_increasing_id().alias("_number"),
                       *(column.alias(name) for name, column in measured.items()))
    scored = held.select("_row", "_number", rules.score().alias("_score"))
    kept = [F.col("_row").getField(name).alias(name) for name in docs.columns if name not in ("score", "predicted")]
    return scored.select(*kept, F.col("_score").alias("score"), ((F.col("_score") >= MIN_SCORE) & (F.col("_number") >= 0)).cast("int").alias("predicted"))
