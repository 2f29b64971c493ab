"""Runnable jobs over a folder of corpus tables, each a function of (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm import alignment, embeddings, licenses, manifest, mixing, packing, quality, repeats, rule_ensemble, secrets, simhash, token_files
from staylens.llm.storage import Workspace


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def token_id_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token-id files in the shared folder and describe each document as
    read back from them."""
    path = Workspace(spark).path()
    token_files.write_token_files(_table(spark, data_dir, "documents"), path)
    return token_files.read_token_files(spark, path)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics and the verdict on every document."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "lang", "source", "text")
    measured = Workspace(spark).keep(quality.text_statistics(docs).drop("text"))
    return quality.judge(measured).select("doc_id", *quality.STATISTICS, "base_failed", "kept", "distance")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents repeated to the target mixture of their sources, in random order."""
    return mixing.mix_sources(_table(spark, data_dir, "documents"))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of secrets in every document."""
    return secrets.secret_report(secrets.find_secrets(_table(spark, data_dir, "documents")))


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents"))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return embeddings.near_vectors(_table(spark, data_dir, "embeddings"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences recognised in every document."""
    return licenses.scan_licenses(_table(spark, data_dir, "documents")).select("doc_id", *licenses.RESULTS)


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the long strings that occur more than once."""
    left = repeats.remove_repeats(_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of up to 1024 tokens."""
    return packing.pack(_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, by rules learned from the labelled ones."""
    scored = rule_ensemble.score_quality(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))
    return scored.select("doc_id", "held_out", "score", "predicted", *rule_ensemble.STATISTICS)


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merkle proof of every document, with a trial: a fifth of the documents has its text lower-cased
    before it is checked against the root, which must then fail where that changed anything."""
    docs = _table(spark, data_dir, "documents")
    upper, lower = ("".join(map(chr, range(ord(a), ord(a) + 26))) for a in "Aa")
    altered = {**{c: F.col(c) for c in manifest.COLUMNS}, "text": F.translate("text", upper, lower)}
    tampered = F.when(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, manifest.digest(list(altered.values())))
    leaves = docs.select("doc_id", "source", manifest.digest([F.col(c) for c in manifest.COLUMNS]).alias("leaf"), tampered.alias("tampered"))
    folded = manifest.fold(F.coalesce("tampered", "leaf"), F.col("path"))
    return manifest.prove(leaves).select(
        "doc_id", "leaf", "subroot", "root", F.sha2(manifest.siblings(F.col("path")), 256).alias("proof_sha256"), folded.alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document."""
    return alignment.align_tokenizers(_table(spark, data_dir, "documents"))[0]
