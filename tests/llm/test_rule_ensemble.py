"""Rule ensemble: statistics against a plain version, rules against their text, held-out accuracy."""

import math
import random
import re
import unicodedata

import pytest
from pyspark.sql import functions as F

from staylens.llm import rule_ensemble

SPACES = "[\x20\x09-\x0d]"


def statistics(text):
    text = (text or "").strip(" \t\n\x0b\f\r")
    words = re.split(SPACES + "+", text) if text else []
    lines = [line for line in re.split(f"{SPACES}*\n{SPACES}*", text) if line]
    n, length = max(1, len(words)), max(1, len(text))

    def share(members):
        return sum(c in members for c in text) / length

    return (math.log1p(len(words)), len(text) / n, share("#*$%&|<>{}~^\\"), sum(unicodedata.category(c) == "Lu" for c in text) / length, share("0123456789"),
            share(".,;:!?"), math.log1p(len(set(words))) / math.log1p(len(words)) if words else 0, sum(a == b for a, b in zip(words, words[1:])) / n,
            len(set(lines)) / max(1, len(lines)), math.log1p(len(words) / max(1, len(lines))))


def test_statistics_equal_plain_version(spark, corpus):
    odd = spark.createDataFrame([(500, "Aa A\n A \n\n A\t\x0b b! #1 |\nA  "), (501, "ÀÉ \U0001d400 12:30\r\n x")], "doc_id long, text string")
    docs = corpus.unionByName(odd, allowMissingColumns=True).withColumn("symbols", F.lit("a column of the same name"))
    found = {tuple(round(v, 9) for v in r[1:]) for r in rule_ensemble.text_statistics(docs).collect()}
    assert found == {tuple(round(v, 9) for v in statistics(r.text)) for r in docs.collect()}


@pytest.fixture(scope="module")
def graded(spark):
    """Made-up clean texts and three kinds of junk, with labels for most of them."""
    rnd, rows = random.Random(3), []
    words = ["".join(rnd.choice("abcdefgh") for _ in range(rnd.randint(2, 9))) for _ in range(2000)]
    for i in range(1200):
        text = " ".join(rnd.choice(words) for _ in range(rnd.randint(20, 200)))
        good = int(i % 5 > 0)
        if not good:
            text = [text.upper(), text.replace(" ", " | "), " ".join([rnd.choice(words)] * 60)][i % 3]
        rows.append((i, text, good if i % 7 else None))
    rows += [(5000, None, None), (5001, "", None), (None, "a text without id", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, quality int")


def test_held_out_documents_are_told_apart(graded):
    scored = rule_ensemble.score_quality(graded.drop("quality"), graded.select("doc_id", "quality"))
    rows = scored.join(graded.select("doc_id", "quality"), "doc_id").where("held_out AND quality IS NOT NULL").collect()
    assert len(rows) > 200 and sum(r.predicted == r.quality for r in rows) > 0.97 * len(rows)
    assert scored.count() == graded.count() and scored.where("score IS NULL OR score < 0 OR score > 1").isEmpty()


def test_rules_are_few_and_give_the_score(graded):
    measured = rule_ensemble.text_statistics(graded).join(graded.select("doc_id", F.col("quality").alias("label")), "doc_id").where("label IS NOT NULL")
    rules = rule_ensemble.fit(measured)
    assert 0 < len(rules.weights) < 60
    for row in measured.select("*", rules.score().alias("score")).limit(50).collect():
        met = [w for rule, w in rules.weights.items() if all((row[name] > limit) == above for name, above, limit in rule)]
        assert row.score == pytest.approx(1 / (1 + math.exp(-rules.intercept - sum(met))))


def test_missing_labels_reject_nothing(graded):
    none = graded.select("doc_id", F.lit(None).cast("int").alias("quality"))
    assert rule_ensemble.score_quality(graded, none).where("predicted = 0").isEmpty()
    assert rule_ensemble.score_quality(graded, none.fillna(1)).where("predicted = 0").isEmpty()
    assert rule_ensemble.score_quality(graded, none.fillna(0)).where("predicted = 1").isEmpty()
    assert rule_ensemble.score_quality(graded.limit(0), none).isEmpty()
