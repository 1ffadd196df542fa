"""Text quality by a sparse ensemble of rules that runs as one Spark column expression.

Boosted trees over simple statistics of the text propose conjunctions: every path from a tree's
root.  Logistic regression with a lasso penalty weighs them and drops most.  What is left is
compiled into built-in expressions, so that scoring needs no model at run time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: One rule: (statistic, whether at most, threshold) conditions that must all hold.
Rule = tuple[tuple[str, bool, float], ...]


def text_statistics(text: Column) -> dict[str, Column]:
    """Statistics of a text; an empty one and NULL have 0 in all of them."""
    text = F.coalesce(text, F.lit(""))
    words = F.split(text, r"[\x20\x09-\x0D]+")
    count = lambda pattern: F.regexp_count(text, F.lit(pattern)).cast("double")
    per = lambda number, all_of: F.when(all_of > 0, number / all_of).otherwise(0.0)
    chars, n_words = F.char_length(text).cast("double"), F.size(words).cast("double")
    return {
        "words": F.when(chars > 0, n_words).otherwise(0.0),
        "distinct_words": F.when(chars > 0, F.size(F.array_distinct(words)) / n_words).otherwise(0.0),
        "word_length": F.when(chars > 0, chars / n_words).otherwise(0.0),
        "capitals": per(count("[A-ZÀ-ÖØ-Þ]"), chars),
        "symbols": per(count(r"[^\p{L}\p{N}\s.,]"), chars),
        "digits": per(count("[0-9]"), chars),
        "stops": per(count("[.,]"), n_words),
        "lines": per(count("\n"), n_words),
    }


@dataclass(frozen=True)
class RuleModel:
    """Weighted rules; the score is the logistic function of the intercept plus those that hold."""

    intercept: float
    weights: dict[Rule, float]

    def score(self) -> Column:
        """The score as an expression over the columns of `text_statistics`."""
        total = F.lit(self.intercept)
        for rule, weight in self.weights.items():
            total = total + F.when(holds(rule), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def holds(rule: Rule) -> Column:
    condition = F.lit(True)
    for name, at_most, threshold in rule:
        condition = condition & (F.col(name) <= threshold if at_most else F.col(name) > threshold)
    return condition


def tree_rules(node, names: list[str], path: Rule = ()) -> list[Rule]:
    """The conditions on the way to each node of a fitted tree but its root."""
    found = [path] if path else []
    if node.numDescendants():
        name, threshold = names[node.split().featureIndex()], node.split().threshold()
        found += tree_rules(node.leftChild(), names, (*path, (name, True, threshold)))
        found += tree_rules(node.rightChild(), names, (*path, (name, False, threshold)))
    return found


def fit_quality_rules(
    labelled: DataFrame, examples: int = 20_000, trees: int = 12, depth: int = 3, penalty: float = 0.001
) -> RuleModel:
    """Learn from `labelled` (doc_id, text, quality 0 or 1); rows with a NULL label are left out.

    At most about `examples` rows are used, chosen by a hash of doc_id.  With rows of one label
    only, or none, the model is the share of label 1 with no rules.
    """
    labelled = labelled.where("quality is not null")
    n = labelled.count()
    share = F.xxhash64("doc_id", F.lit(5)) / 2.0**64 + 0.5
    rows = labelled.where(share < examples / max(n, 1)).select("text", F.col("quality").cast("double").alias("label"))
    statistics = text_statistics(F.col("text"))
    names = [*statistics]
    rows = VectorAssembler(inputCols=names, outputCol="statistics").transform(
        rows.select("label", *[c.alias(k) for k, c in statistics.items()])
    ).cache()
    try:
        seen = {row["label"]: row["count"] for row in rows.groupBy("label").count().collect()}
        if len(seen) < 2:
            return RuleModel(20.0 if 1.0 in seen else -20.0 if seen else 0.0, {})
        boosted = GBTClassifier(featuresCol="statistics", maxIter=trees, maxDepth=depth, seed=1).fit(rows)
        nodes = [tree._call_java("rootNode") for tree in boosted.trees]
        rules = sorted({rule for node in nodes for rule in tree_rules(node, names)})
        held = rows.select("label", *[holds(rule).cast("double").alias(f"rule_{k}") for k, rule in enumerate(rules)])
        held = VectorAssembler(inputCols=held.columns[1:], outputCol="rules").transform(held).select("label", "rules")
        lasso = LogisticRegression(featuresCol="rules", regParam=penalty, elasticNetParam=1.0, standardization=False)
        fitted = lasso.fit(held)
        weights = {rule: float(w) for rule, w in zip(rules, fitted.coefficients) if w}
        return RuleModel(float(fitted.intercept), weights)
    finally:
        rows.unpersist()


def score_quality(docs: DataFrame, model: RuleModel) -> DataFrame:
    """Score every whole `text` of `docs`: doc_id, score (0 to 1, higher for better text)."""
    statistics = {k: c for k, c in text_statistics(F.col("text")).items()}
    return docs.select("doc_id", *[c.alias(k) for k, c in statistics.items()]).select("doc_id", model.score().alias("score"))
