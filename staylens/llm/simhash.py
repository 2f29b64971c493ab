"""SimHash near-duplicates: fingerprints that differ in few bits link their documents.

A text's fingerprint has 64 bits; each is the majority over the hashes of the text's word shingles.
Distinct fingerprints are compared as follows.

* Fingerprints within ``MOST_BITS`` bits agree in three of five blocks of bits, so each is filed
  under the ten choices of three blocks and compared only with those that share one.
* A pivot table holds each one's Hamming distances to fixed reference fingerprints.  By the triangle
  inequality two fingerprints are at least as far apart as their distances to any pivot differ, so
  a pair whose largest difference exceeds the limit is discarded; the others are verified.
* Where very many fingerprints share blocks, each is filed under itself and its one-bit variants
  instead: two share such a value exactly if they differ in at most two bits.  All that share one
  link to the smallest, so rows grow with the fingerprints and not with their pairs.

Defined cases: a null or empty text has fingerprint zero, and links like any other; repeated rows
share their fingerprint and component; further columns are ignored; an empty table gives no rows.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.llm.components import components
from staylens.llm.storage import Workspace

SEED = 42
MOST_BITS = 2
PIVOTS = 16
#: Lowest bits of the five blocks, and the end.
BLOCKS = [0, 13, 26, 39, 52, 64]
#: Fingerprints under one choice of blocks that are still compared pair by pair.
MOST_PAIRED = 64


def fingerprint(text: str | None, shingle: int) -> int:
    """Majority of the XXH64 bits of all word shingles, as a signed 64-bit number."""
    words = (text or "").encode("utf-8").lower().split()
    if not words:
        return 0
    joined, hashed = b" ".join(words), xxhash.xxh64_intdigest
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:-1].tolist()]
    last = max(len(words) - shingle + 1, 1)
    hashes = np.array([hashed(joined[a:b], SEED) for a, b in zip(starts[:last], (ends[-last:] - 1).tolist())], dtype="<u8")
    set_bits = np.zeros(64, dtype=np.int64)
    for i in range(0, last, 1 << 16):
        set_bits += np.unpackbits(hashes[i:i + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > last, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """doc_id and fingerprint of every row."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return docs.select("doc_id", simhash("text").alias("fingerprint"))


def _bits(x: Column, y: Column) -> Column:
    return F.bit_count(x.bitwiseXOR(y))


def _filed(distinct: DataFrame) -> DataFrame:
    """Each fingerprint under every choice of three blocks, with its row of the pivot table."""
    keys = []
    for number, blocks in enumerate(combinations(range(5), 3)):
        mask = sum(((1 << BLOCKS[b + 1]) - (1 << BLOCKS[b])) for b in blocks)
        signed = mask - (1 << 64) if mask >> 63 else mask
        keys.append(F.struct(F.lit(number).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(signed)).alias("value")))
    pivots = [_bits(F.col("fingerprint"), F.xxhash64(F.lit(i))).cast("tinyint") for i in range(PIVOTS)]
    return distinct.select("fingerprint", F.array(*pivots).alias("far"), F.explode(F.array(*keys)).alias("key"))


def _links(distinct: DataFrame) -> DataFrame:
    """Pairs of fingerprints within MOST_BITS bits that connect all such fingerprints."""
    filed = _filed(distinct)
    sizes = filed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    paired = filed.join(sizes.where(F.col("n") <= MOST_PAIRED), "key")
    x, y = paired.alias("x"), paired.alias("y")
    near = F.lit(True)
    for i in range(PIVOTS):
        near = near & (F.abs(F.col("x.far")[i] - F.col("y.far")[i]) <= MOST_BITS)
    same = (F.col("x.key") == F.col("y.key")) & (F.col("x.fingerprint") < F.col("y.fingerprint"))
    pairs = x.join(y, same & near & (_bits(F.col("x.fingerprint"), F.col("y.fingerprint")) <= MOST_BITS)).select(F.col("x.fingerprint").alias("a"), F.col("y.fingerprint").alias("b"))

    crowded = filed.join(sizes.where(F.col("n") > MOST_PAIRED), "key", "left_semi").select("fingerprint").distinct()
    bits = F.array(F.lit(0).cast("long"), *[F.lit(1 << b if b < 63 else -(1 << 63)).cast("long") for b in range(64)])
    variants = crowded.select("fingerprint", F.explode(F.transform(bits, lambda b: F.col("fingerprint").bitwiseXOR(b))).alias("variant"))
    least = variants.groupBy("variant").agg(F.min("fingerprint").alias("b"), F.count("*").alias("n")).where("n > 1")
    stars = variants.join(least, "variant").where("fingerprint != b").select(F.col("fingerprint").alias("a"), "b")
    return pairs.union(stars)


def near_duplicates(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """doc_id, fingerprint and component_id (the smallest doc_id reachable) of every row."""
    work = Workspace(docs.sparkSession)
    marked = work.keep(fingerprints(docs, shingle))
    distinct = work.keep(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    groups = work.keep(components(_links(distinct)))
    grouped = distinct.join(groups, distinct["fingerprint"] == groups["node"], "left").select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("group"))
    smallest = grouped.groupBy("group").agg(F.min("first").alias("component_id"))
    owners = work.keep(grouped.join(smallest, "group").select("fingerprint", "component_id"))
    return marked.join(owners, "fingerprint").select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
