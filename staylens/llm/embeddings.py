"""Near-duplicate vectors: every pair with a cosine of at least a threshold.

Vectors are scaled to length one and quantised to int8.  Blocks of vectors are multiplied with each
other; a product of quantised vectors is off the true cosine by at most the sum of the two vectors'
quantisation errors.  So a pair is surely below the threshold, surely above it, or recomputed in
double precision.

Equal vectors are compared once, as one with a count, so copies never make pairs.  Blocks return one
row for each linked vector, not for each pair: its number of links there and the vector that stands
for the ones it is connected with.  The work is quadratic in the number of different vectors, as an
exact comparison in many dimensions is; each task holds two blocks.

Defined cases: vectors that are null, empty, zero or hold null or non-finite components link with
nothing and are kept; vectors of different length are never compared; repeated ids stay separate
rows; further columns are ignored; an empty table gives no rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.components import components
from staylens.llm.storage import Workspace

THRESHOLD = 0.95
#: Vectors in a block; a task multiplies two blocks in strips.
BLOCK = 8192
STRIP = 256
#: Bound on the rounding of single-precision products of vectors of length one.
ROUNDING = 1e-5


def quantise(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """int8 vectors, their scales and the length of what quantising took from each."""
    scale = np.abs(unit).max(axis=1) / 127
    small = np.rint(unit / scale[:, None]).astype(np.int8)
    return small, scale, np.linalg.norm(unit - small * scale[:, None], axis=1)


class _Forest:
    """Union-find over the vectors of two blocks."""

    def __init__(self, size: int):
        self.root = np.arange(size)

    def join(self, members: np.ndarray) -> None:
        roots = np.unique(self.root[members])
        while not np.array_equal(above := self.root[roots], roots):
            roots = np.unique(above)
        self.root[roots] = roots[0]
        self.root[members] = roots[0]

    def roots(self) -> np.ndarray:
        while not np.array_equal(above := self.root[self.root], self.root):
            self.root = above
        return self.root


def compare_blocks(x: np.ndarray, y: np.ndarray | None, threshold: float = THRESHOLD):
    """For unit vectors ``x`` and ``y`` (or ``x`` with itself) yields, for each vector of ``x`` with
    links, its number and the linked vectors."""
    itself = y is None
    y = x if itself else y
    small_x, scale_x, error_x = quantise(x)
    small_y, scale_y, error_y = quantise(y)
    right = (small_y * scale_y[:, None]).astype(np.float32).T
    for at in range(0, len(x), STRIP):
        rows = slice(at, at + STRIP)
        near = (small_x[rows] * scale_x[rows, None]).astype(np.float32) @ right
        # |x.y - x'.y'| <= |x - x'| |y| + |x'| |y - y'|, and |x'| <= 1 + |x - x'|
        widest = error_x[rows].max() + (1 + error_x[rows].max()) * error_y.max() + ROUNDING
        i, j = np.nonzero(near >= threshold - widest)
        off = error_x[at + i] + (1 + error_x[at + i]) * error_y[j] + ROUNDING
        sure = near[i, j] >= threshold + off
        open_ = ~sure & (near[i, j] >= threshold - off)
        for part in np.array_split(np.nonzero(open_)[0], len(i) // (1 << 16) + 1):
            sure[part] = np.einsum("ij,ij->i", x[at + i[part]], y[j[part]]) >= threshold
        i, j = i[sure] + at, j[sure]
        if itself:
            i, j = i[i != j], j[i != j]
        starts = np.nonzero(np.diff(i, prepend=-1))[0]
        yield from zip(i[starts].tolist(), np.split(j, starts[1:]) if len(i) else [])


def _compare(cell: pd.DataFrame) -> pd.DataFrame:
    """Links of the vectors of one block (side 0) with those of another (side 1) or each other."""
    cell = cell.sort_values(["side", "first"])
    unit = np.stack(cell["vector"].to_numpy()).astype(np.float64)
    unit /= np.abs(unit).max(axis=1, keepdims=True)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    first, n = cell["first"].to_numpy(), cell["n"].to_numpy()
    left = int((cell["side"] == 0).sum())
    two = left < len(cell)
    links, forest = np.zeros(len(cell), dtype=np.int64), _Forest(len(cell))
    if left and (two or cell["alone"].iloc[0]):
        for i, partners in compare_blocks(unit[:left], unit[left:] if two else None):
            partners = partners + left if two else partners
            links[i] += n[partners].sum()
            if two:
                links[partners] += n[i]
            forest.join(np.append(partners, i))
    linked = np.nonzero(links)[0]
    return pd.DataFrame({"first": first[linked], "links": links[linked], "linked_to": first[forest.roots()[linked]]})


def near_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id, n_links (other vectors linked directly), component_id (smallest vec_id reachable)
    and kept (it is that one) for every row of ``vectors`` (vec_id, embedding)."""
    work = Workspace(vectors.sparkSession)
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = F.coalesce(finite & F.exists(vector, lambda v: v != 0), F.lit(False))
    rows = vectors.select("vec_id", F.when(usable, vector).alias("vector"))
    distinct = work.keep(rows.where("vector is not null").groupBy("vector").agg(F.min("vec_id").alias("first"), F.count("*").alias("n")))

    blocks = max(1, -(-distinct.count() // BLOCK))
    block = F.pmod(F.xxhash64("vector"), F.lit(blocks)).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    placed = distinct.select("vector", "first", "n", F.size("vector").alias("length"), block.alias("own")).select("*", other.alias("other"))
    placed = placed.select("vector", "first", "n", "length", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                           (F.col("own") > F.col("other")).cast("int").alias("side"), (F.col("own") == F.col("other")).alias("alone"))
    found = work.keep(placed.groupBy("length", "low", "high").applyInPandas(_compare, "first long, links long, linked_to long"))

    groups = components(found.select("first", "linked_to"))
    links = found.groupBy("first").agg(F.sum("links").alias("links"))
    classes = (distinct.join(links, "first", "left").join(groups, distinct["first"] == groups["node"], "left")
               .select("vector", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"), F.coalesce("component", "first").alias("component_id")))
    out = rows.join(classes, "vector", "left").select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
    return out.withColumn("kept", F.col("vec_id") == F.col("component_id"))
