"""Every stage of the corpus pipeline keeps what it should, whatever the columns are called."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

#: Names that operators give to columns of their own.
CLASHING = ["secrets", "copy", "kept", "n_words", "distance", "changed", "row", "base_failed"]


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts of two sources with copies, null and empty texts, junk and a made-up password."""
    rnd = random.Random(6)
    words = ["".join(rnd.choice(["ta", "ren", "li", "mo", "sen", "ar"]) for _ in range(rnd.randint(1, 4))) for _ in range(900)]
    texts = [" ".join(rnd.choices(words, k=rnd.randint(60, 90))) for _ in range(150)]
    texts += [texts[0], texts[0], None, None, "", "short", "again and again " * 40, texts[1] + " password = Zk3vQ9xT7pLw2RbN"]
    rows = [(i, t, "en", f"s{i % 2}", len(t or ""), *[f"{c}{i}" for c in CLASHING]) for i, t in enumerate(texts)]
    rows += [rows[5], (None, texts[7] + " more", None, None, 3, *["x"] * len(CLASHING))]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int, " + ", ".join(f"{c} string" for c in CLASHING))


def unchanged(found, docs):
    return found.columns == docs.columns and found.exceptAll(docs).isEmpty()


def test_quality_stage(spark, docs):
    found = pipeline.drop_low_quality(spark, docs, "")
    assert unchanged(found, docs)
    ids = {r.doc_id for r in found.collect()}
    assert not ids & {152, 153, 154, 155, 156} and len(ids & set(range(150))) > 140


def test_duplicate_stage(spark, docs):
    found = pipeline.drop_near_duplicates(spark, docs, "")
    assert unchanged(found, docs)
    ids = [r.doc_id for r in found.collect()]
    assert len(set(ids) & {0, 150, 151}) == 1 and len(set(ids) & {152, 153, 154}) == 1 and ids.count(5) == 1
    assert len(ids) == len(set(ids))


def test_secret_stage(spark, docs):
    found = pipeline.mask_secrets(spark, docs, "")
    assert found.count() == docs.count() and unchanged(found.where("doc_id IS NULL OR doc_id != 157"), docs)
    masked = found.where("doc_id = 157").first()
    assert masked.text.endswith(" [SECRET]") and masked.n_chars == len(masked.text) and masked.copy == "copy157"


def test_mixture_stage(spark, docs):
    found = pipeline.mix_sources(spark, docs, "")
    assert found.columns == docs.columns and found.distinct().exceptAll(docs.distinct()).isEmpty() and not found.isEmpty()


def test_all_stages(spark, docs, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    pieces = pipeline.run(spark, str(tmp_path))
    total = pieces.groupBy("sequence_id").agg(F.sum("length").alias("n"))
    assert not pieces.isEmpty() and total.where("n > 1024").isEmpty()


def test_empty_table(spark, docs):
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs.limit(0), "").isEmpty()
