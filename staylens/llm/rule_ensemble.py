"""Quality scores from a sparse ensemble of rules over text statistics.

Shallow trees, grown on labelled documents, cut the space of statistics.  Every path from a root to a node
is a rule: a conjunction of limits such as ``variety <= 0.8 AND symbols > 0.03``.  A logistic regression
with a lasso penalty weighs the rules and drops most of them; what remains is compiled into one Spark column
expression, which can be read, stored and applied without the model.

The statistics are shares and averages of the whole text, so that they mean the same in any language and for
any length; ``variety`` relates the logarithms of different and all words, since long texts repeat more words.  Trees and weights are fitted by Spark on all labelled documents given.

Defined cases: null and empty texts have statistics of zero and are scored like any other; labels other than 0 and
1 don't count, and of several labels of one document the lower one counts; without labels of both classes there are no rules, and
the score is the share of good labels, counting one good label beside those given, so that nothing is
rejected for want of labels; repeated rows are scored alike.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.llm.storage import Workspace

SPACES = " \t\n\x0b\f\r"
STATISTICS = ["log_words", "word_length", "symbols", "capitals", "digits", "marks", "variety", "next_repeats", "unique_lines", "line_words"]

TREES = 24
DEPTH = 3
#: Labelled documents that a node of a tree covers at least.
FEWEST_COVERED = 5
#: Weight of the lasso penalty.
PENALTY = 0.001
SEED = 17

#: One limit of a rule: statistic, whether it must lie above, and the limit.
Limit = tuple[str, bool, float]


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``STATISTICS`` of every row."""
    text = F.btrim(F.coalesce("text", F.lit("")), F.lit(SPACES))
    rows = docs.select("doc_id", text.alias("text"))
    rows = rows.select("doc_id", "text", F.when(F.col("text") == "", F.array().cast("array<string>")).otherwise(F.split("text", r"[\x20\x09-\x0D]+")).alias("words"),
                       F.filter(F.split("text", r"[\x20\x09-\x0D]*\n[\x20\x09-\x0D]*"), lambda line: line != "").alias("lines"))
    n_words, n_lines = F.greatest(F.size("words"), F.lit(1)), F.greatest(F.size("lines"), F.lit(1))
    length = F.greatest(F.length("text"), F.lit(1))

    def share(characters: str) -> Column:
        return (F.length("text") - F.length(F.regexp_replace("text", characters, ""))) / length

    repeats = F.size(F.filter("words", lambda w, i: (i > 0) & (w == F.get("words", i - 1))))
    return rows.select(
        "doc_id", F.log1p(F.size("words")).alias("log_words"), (F.length("text") / n_words).alias("word_length"),
        share(r"[#*$%&|<>{}~^\\]+").alias("symbols"), share(r"\p{Lu}+").alias("capitals"), share("[0-9]+").alias("digits"), share("[.,;:!?]+").alias("marks"),
        (F.log1p(F.size(F.array_distinct("words"))) / F.log1p(n_words)).alias("variety"), (repeats / n_words).alias("next_repeats"),
        (F.size(F.array_distinct("lines")) / n_lines).alias("unique_lines"), F.log1p(F.size("words") / n_lines).alias("line_words"))


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules; the score is the logistic function of their sum and the intercept."""

    intercept: float
    weights: dict[tuple[Limit, ...], float] = field(default_factory=dict)

    def score(self) -> Column:
        """The score as an expression over ``STATISTICS``."""
        total = F.lit(self.intercept)
        for rule, weight in self.weights.items():
            total = total + F.when(condition(rule), F.lit(weight)).otherwise(F.lit(0.0))
        return 1 / (1 + F.exp(-total))

    def __str__(self) -> str:
        lines = [f"{w:+.3f}  {' AND '.join(f'{name} {">" if above else "<="} {limit:.4g}' for name, above, limit in rule)}"
                 for rule, w in sorted(self.weights.items(), key=lambda x: -abs(x[1]))]
        return "\n".join([f"{self.intercept:+.3f}", *lines])


def condition(rule: tuple[Limit, ...]) -> Column:
    """Whether a row of statistics meets all limits of the rule."""
    met = F.lit(True)
    for name, above, limit in rule:
        met = met & (F.col(name) > limit if above else F.col(name) <= limit)
    return met


def _tighten(rule: list[Limit]) -> tuple[Limit, ...]:
    """The same rule with one limit for each statistic and side, in a fixed order."""
    tight: dict[tuple[str, bool], float] = {}
    for name, above, limit in rule:
        known = tight.get((name, above), limit)
        tight[name, above] = max(known, limit) if above else min(known, limit)
    return tuple(sorted((name, above, limit) for (name, above), limit in tight.items()))


def _paths(node, rule: list[Limit]) -> list[tuple[Limit, ...]]:
    """Rules of all nodes below ``node``, a node of a fitted Spark tree."""
    if node.subtreeDepth() == 0:
        return []
    split, found = node.split(), []
    for child, above in ((node.leftChild(), False), (node.rightChild(), True)):
        longer = [*rule, (STATISTICS[split.featureIndex()], above, split.threshold())]
        found += [_tighten(longer), *_paths(child, longer)]
    return found


def fit(labelled: DataFrame) -> RuleEnsemble:
    """Rules learned from rows of ``STATISTICS`` and ``label`` (0 or 1), best a stored table."""
    n, good = labelled.agg(F.count("label"), F.coalesce(F.sum("label"), F.lit(0))).first()
    if good in (0, n):
        share = min((good + 1) / (n + 1), 1 - 1e-9)
        return RuleEnsemble(math.log(share / (1 - share)))
    rows = labelled.select(F.col("label").cast("double").alias("label"), *STATISTICS)
    trees = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, minInstancesPerNode=FEWEST_COVERED, featureSubsetStrategy="onethird", seed=SEED)
    forest = trees.fit(rows.select("label", array_to_vector(F.array(*STATISTICS)).alias("features")))
    rules = sorted({rule for tree in forest.trees for rule in _paths(tree._java_obj.rootNode(), [])})
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=PENALTY, standardization=False, maxIter=200)
    met = F.array(*[condition(rule).cast("double") for rule in rules])
    model = lasso.fit(rows.select("label", array_to_vector(met).alias("features")))
    return RuleEnsemble(model.intercept, {rule: float(w) for rule, w in zip(rules, model.coefficients.toArray()) if w})


def fold_of(doc_id: str) -> Column:
    """Quarter of the documents that a document belongs to."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(4))


def score_quality(docs: DataFrame, labels: DataFrame, held_out: int = 2, accept: float = 0.7) -> DataFrame:
    """doc_id, held_out, score and predicted (1 from ``accept`` on) of every row of ``docs``, with its statistics.

    ``labels`` (doc_id, quality) of the fold ``held_out`` are never learned from.
    """
    work = Workspace(docs.sparkSession)
    measured = work.keep(text_statistics(docs))
    known = labels.where(F.col("quality").isin(0, 1) & (fold_of("doc_id") != held_out)).groupBy("doc_id").agg(F.min("quality").alias("label"))
    rules = fit(work.keep(measured.join(known, "doc_id").select("label", *STATISTICS)))
    return measured.select("doc_id", F.coalesce(fold_of("doc_id") == held_out, F.lit(False)).alias("held_out"), rules.score().alias("score"), *STATISTICS).withColumn(
        "predicted", (F.col("score") >= accept).cast("int"))
