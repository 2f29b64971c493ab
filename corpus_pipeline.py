"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, data_dir) and returns what the next one works on; between stages the
documents are written as Parquet.  All stages but the last return the columns of their documents, unchanged
but for what the stage says; columns named like those that an operator adds are set aside meanwhile.

Documents have doc_id, text, lang and source.  Rows with a repeated or null doc_id stay separate documents, and an
empty table passes through as one.  What happens to null and empty texts is said at each stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm import mixing, packing, quality, secrets, simhash
from staylens.llm.storage import Workspace


NEEDED = ["doc_id", "text", "lang", "source"]


def _set_aside(docs: DataFrame) -> DataFrame:
    """The columns that operators need, and all others as one."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in NEEDED]
    return docs.select(*NEEDED, F.struct(*others).alias("others") if others else F.lit(0).alias("others"))


def _restored(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """``rows`` made from ``_set_aside(docs)`` with the columns of ``docs``."""
    return rows.select(*[F.col(c) if c in NEEDED else F.col(f"others.`{c}`").alias(c) for c in docs.columns])


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents within the fixed limits that are no outliers of their language and source.  Null and
    empty texts have too few words and go."""
    measured = Workspace(spark).keep(quality.text_statistics(_set_aside(docs)))
    return _restored(quality.judge(measured).where("kept"), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, that with the first row number.  Null and empty texts
    are duplicates of each other."""
    # numbers tell repeated ids apart; they are stored, since a later scan may count differently
    rows = Workspace(spark).keep(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")))
    groups = simhash.near_duplicates(rows.select(F.col("row").alias("doc_id"), "doc.text"))
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("row"))
    return rows.join(first, "row", "left_semi").select("doc.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with secrets in their texts replaced by a mark and ``n_chars``, if there, brought
    up to date.  Null texts stay null."""
    found = secrets.find_secrets(_set_aside(docs)).withColumn("changed", F.size("secrets") > 0)
    masked = secrets.mask_secrets(found)
    if "n_chars" in docs.columns:
        n_chars = F.when(F.col("changed"), F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("others.n_chars"))
        masked = masked.withColumn("others", F.col("others").withField("n_chars", n_chars))
    return _restored(masked, docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources reach their target shares, shuffled.  Null and
    empty texts have no size, and are repeated like the rest of their source."""
    return _restored(mixing.mix_sources(_set_aside(docs)), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of documents in sequences of up to 1024 tokens.  Null and empty texts have one token."""
    return packing.pack(docs)


STAGES = [
    ("quality rules", drop_low_quality),
    ("near-duplicates", drop_near_duplicates),
    ("secret scan", mask_secrets),
    ("source mixture", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    work = Workspace(spark)
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    for _, stage in STAGES:
        docs = work.keep(stage(spark, docs, data_dir))
    return docs
