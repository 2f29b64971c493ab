"""Mixing sources to target weights by Poisson replication.

A source's repetition rate is the text it should contribute over the text it has.  Each document
is repeated a Poisson-distributed number of times with that mean, found by inverting the
distribution at a uniform number hashed from the document and the seed, so a rerun makes the same
mixture and no document depends on another.  The copies are then shuffled over all partitions.

Defined cases: a null source is a source of its own; null and empty texts have no size, and a
source with only such texts keeps each row once; repeated rows get the same count; an empty table
gives an empty one; a column named ``copy`` is replaced, all others pass through.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.llm.storage import Workspace

#: Larger rates are drawn as sums of independent parts, each with a mean up to this.
LARGEST_PART = 200.0


def _uniform(*columns: Column | int) -> Column:
    """A number in [0, 1) hashed from the columns."""
    hashed = F.xxhash64(*[c if isinstance(c, Column) else F.lit(c) for c in columns])
    return F.shiftrightunsigned(hashed, 11) * F.lit(2.0**-53)


def source_rates(docs: DataFrame, weights: dict[str, float] | None = None, balance: float = 0.5, epochs: float = 1.0) -> DataFrame:
    """Repetition rate of each source.

    ``weights`` are target shares by source (sources it lacks get none); without it a source's
    target is its size to the power ``balance`` (1 keeps the given mixture, 0 evens it out).
    ``epochs`` is the size of the mixture in multiples of the input.
    """
    sizes = docs.groupBy("source").agg(F.sum(F.coalesce(F.length("text"), F.lit(0))).cast("double").alias("size"))
    if weights is None:
        weight = F.when(F.col("size") > 0, F.pow("size", F.lit(balance))).otherwise(0.0)
    else:
        weight = F.lit(0.0)
        for source, share in weights.items():
            weight = F.when(F.col("source").eqNullSafe(source), share).otherwise(weight)
    weighted = sizes.withColumn("weight", weight)
    total = weighted.agg(F.sum("size").alias("size"), F.sum("weight").alias("weight")).first()
    per_weight = epochs * (total["size"] or 0.0) / (total["weight"] or 1.0)
    return weighted.select("source", F.when(F.col("size") > 0, F.col("weight") * per_weight / F.col("size")).otherwise(F.lit(None)).alias("rate"))


def _with_distribution(rates: DataFrame) -> DataFrame:
    """Adds the number of parts and the cumulative Poisson probabilities of a part."""
    parts = F.greatest(F.lit(1), F.ceil(F.col("rate") / LARGEST_PART)).cast("int")
    most = int(LARGEST_PART + 12 * math.sqrt(LARGEST_PART) + 30)
    mean = F.col("mean")

    def step(acc: Column, k: Column) -> Column:
        log_p = acc["log_p"] + F.log(mean) - F.log(k.cast("double"))
        return F.struct(log_p.alias("log_p"), F.concat(acc["cdf"], F.array(F.element_at(acc["cdf"], -1) + F.exp(log_p))).alias("cdf"))

    start = F.struct((-mean).alias("log_p"), F.array(F.exp(-mean)).alias("cdf"))
    cdf = F.when(mean > 0, F.aggregate(F.sequence(F.lit(1), F.lit(most)), start, step)["cdf"]).when(mean == 0, F.array(F.lit(1.0)))
    return rates.withColumn("parts", parts).withColumn("mean", F.col("rate") / F.col("parts")).select("source", "parts", cdf.alias("cdf"))


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, balance: float = 0.5, epochs: float = 1.0, seed: int = 17) -> DataFrame:
    """``docs`` repeated to the target mixture and shuffled, with the number of the copy (from 1)."""
    rates = Workspace(docs.sparkSession).keep(_with_distribution(source_rates(docs, weights, balance, epochs)))
    rows = docs.select(F.struct(*[c for c in docs.columns if c != "copy"]).alias("doc"))
    joined = rows.join(rates, rows["doc.source"].eqNullSafe(rates["source"]), "left")
    drawn = F.aggregate(F.sequence(F.lit(1), F.col("parts")), F.lit(0), lambda n, part: n + F.size(F.filter("cdf", lambda c: c <= _uniform(seed, F.col("doc.doc_id"), part))))
    times = F.when(F.col("cdf").isNull(), 1).otherwise(drawn)
    copies = (joined.select("doc", times.alias("times")).where("times > 0")
              .select("doc", F.explode(F.sequence(F.lit(1), F.col("times"))).alias("copy")))
    place = F.xxhash64(F.lit(seed + 1), "doc.doc_id", "copy")
    return copies.withColumn("place", place).repartition("place").sortWithinPartitions("place").select("doc.*", "copy")
