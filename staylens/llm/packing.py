"""Packing of documents into token sequences with lexically related neighbours.

Whole windows of a long document are sequences of their own.  What is left of each document is
packed: documents are dealt by content to shards of bounded size, each with a BM25 inverted index
over the token ids of the whole documents.  A seed document opens a window, the index returns its best unused neighbours, and these fill
the window in turn; the last one is cut to fit and its rest opens the next window.  So only the last
window of a shard can have padding.

The shard comes from min-hashes of a document's ids, in which an id counts by its rarity among all
documents: two documents meet with a chance of about the share of telling ids they have in common,
however many shards there are.  Documents are ordered by their first and then their second min-hash
and the order is cut into equal shards, so a large group of similar documents fills several shards.

Defined cases: a null text counts as empty (one closing id); rows with a repeated or null doc_id are
packed separately; further columns are ignored; an empty table gives no pieces.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.storage import Workspace
from staylens.llm.tokens import encoder, read_tokenizer, release_encoders

WINDOW = 1024
#: Documents in a shard, about; its index takes a few MB.
SHARD = 4096
#: Documents with equal min-hashes are spread over so many places of the order.
SPREAD = 1 << 12
#: BM25's saturation of frequent ids and weight of a document's length.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def _crc(ids: np.ndarray) -> int:
    return zlib.crc32(ids.astype("<u4").tobytes())


def _narrow(numbers: np.ndarray) -> np.ndarray:
    """The numbers in as few bytes each as the largest one needs."""
    return numbers.astype(np.min_scalar_type(int(numbers.max())))


class Index:
    """BM25 inverted index over the token ids of a shard's documents, each given as its different ids
    and how often it has them."""

    def __init__(self, documents: list[tuple[np.ndarray, np.ndarray]]):
        lengths = np.array([n.sum() for _, n in documents])
        owner = np.repeat(np.arange(len(documents)), [len(ids) for ids, _ in documents])
        ids = np.concatenate([ids for ids, _ in documents]).astype(np.int64)
        order = np.lexsort((owner, ids))
        ids, self.owner = ids[order], owner[order]
        counts = np.concatenate([n for _, n in documents])[order]
        self.ids, self.starts = np.unique(ids, return_index=True)
        self.ends = np.append(self.starts[1:], len(ids))
        found_in = self.ends - self.starts
        self.rarity = np.log1p((len(documents) - found_in + 0.5) / (found_in + 0.5))
        norm = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * lengths / lengths.mean())
        self.weight = np.repeat(self.rarity, found_in) * counts * (SATURATION + 1) / (counts + norm[self.owner])
        self.size = len(documents)
        # ids of many documents have a full row of weights, which adds up faster than postings
        common = np.nonzero(found_in > self.size // 8)[0]
        self.row = np.full(len(self.ids), -1)
        self.row[common] = np.arange(len(common))
        self.full = np.zeros((len(common), self.size))
        for i, r in enumerate(common):
            # in single precision, whose sums are exact in double precision, in any order
            self.full[i, self.owner[self.starts[r]:self.ends[r]]] = self.weight[self.starts[r]:self.ends[r]].astype(np.float32)
        # most documents have the ids of ``usual``: their sum is at hand, and what a document lacks is taken off
        self.usual = found_in[common] > self.size // 2
        self.base = self.full[self.usual].sum(axis=0)
        self.columns = np.arange(self.size)  # documents in ``full`` and ``base``

    def _common_scores(self, rows: np.ndarray, unused: np.ndarray) -> np.ndarray:
        """Sum of these rows of ``full`` for each unused document."""
        if np.count_nonzero(unused) < 0.8 * len(self.columns):
            left = unused[self.columns]
            self.columns, self.full, self.base = self.columns[left], np.compress(left, self.full, axis=1), self.base[left]
        given = np.zeros(len(self.usual), dtype=bool)
        given[rows] = True
        total = self.base.copy()
        for row in np.nonzero(given & ~self.usual)[0].tolist():
            total += self.full[row]
        for row in np.nonzero(self.usual & ~given)[0].tolist():
            total -= self.full[row]
        scores = np.zeros(self.size)
        scores[self.columns] = total
        return scores

    def neighbours(self, document: np.ndarray, unused: np.ndarray) -> Iterator[int]:
        """Unused documents that share ids with ``document``, given as its different ids, the best first.
        Documents once used stay so."""
        ids = np.searchsorted(self.ids, document)
        full = self.row[ids]
        scores = self._common_scores(full[full >= 0], unused)
        rare = [slice(self.starts[i], self.ends[i]) for i in ids[full < 0]]
        if rare:
            scores += np.bincount(np.concatenate([self.owner[s] for s in rare]), np.concatenate([self.weight[s] for s in rare]), self.size)
        scores *= unused
        while scores[best := int(scores.argmax())] > 0:
            yield best
            scores[best] = 0


def fill_windows(sizes: list[int], contents: list[tuple[np.ndarray, np.ndarray]], window: int = WINDOW) -> Iterator[tuple[int, int, int, int, int]]:
    """Packs ``sizes`` ids of documents that are told apart by their ``contents``.  Yields pieces: document,
    first id, number of ids, window and place in the window."""
    index, unused, taken = Index(contents), np.ones(len(sizes), dtype=bool), np.zeros(len(sizes), dtype=np.int64)
    number, following, seed = 0, 0, None
    while True:
        if seed is None:
            while following < len(sizes) and not unused[following]:
                following += 1
            if following == len(sizes):
                return
            seed = following
        place, cut = 0, None
        unused[seed] = False
        neighbours = iter(())
        current, asked = seed, False
        while current is not None:
            size = min(sizes[current] - taken[current], window - place)
            yield current, int(taken[current]), int(size), number, place
            taken[current] += size
            place += size
            unused[current] = False
            if taken[current] < sizes[current]:
                cut = current
            if place == window:
                break
            if not asked:
                neighbours, asked = index.neighbours(contents[seed][0], unused), True
            current = next(neighbours, None)
            if current is None:  # nothing related is left
                rest = np.argmax(unused)
                current = int(rest) if unused[rest] else None
        number, seed = number + 1, cut


def _encoded(docs: DataFrame, tokenizer: str | None, window: int) -> DataFrame:
    """Pieces of whole windows (without ids) and the rest of each document, with its ids and the
    different ids of the whole document and their numbers."""
    content = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer))
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "rest", "ids", "counts"]
    types = [pa.int64()] * 5 + [pa.binary()] * 3

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = encoder(content.value)
        for batch in batches:
            rows, size = [], 0
            for doc_id, encoded in zip(batch.column(0).to_pylist(), tool.encode_all(batch.column(1)), strict=True):
                ids = np.append(np.frombuffer(encoded, dtype=tool.dtype), tool.dtype.type(0))
                whole = len(ids) // window * window
                rows += [(doc_id, at, window, _crc(ids[at:at + window]), len(ids), None, None, None) for at in range(0, whole, window)]
                if whole < len(ids):
                    different, counts = np.unique(ids, return_counts=True)
                    rows.append((doc_id, whole, len(ids) - whole, None, len(ids), ids[whole:].tobytes(), different.tobytes(), _narrow(counts).tobytes()))
                size += len(encoded)
                if size > 8 << 20:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return docs.select("doc_id", "text").mapInArrow(pieces, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, rest binary, ids binary, counts binary")


def _rarity(rests: DataFrame, dtype: str, vocabulary: int) -> np.ndarray:
    """BM25's rarity of each id of the vocabulary among all documents with a rest; zero where no two share it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found_in, documents = np.zeros(vocabulary, dtype=np.int64), 0
        for batch in batches:
            documents += len(batch)
            for ids in batch.column(0):
                found_in[np.frombuffer(ids.as_buffer(), dtype=dtype)] += 1
        ids = np.nonzero(found_in)[0]
        yield pa.RecordBatch.from_arrays([pa.array(np.append(ids, -1), pa.int64()), pa.array(np.append(found_in[ids], documents), pa.int64())], ["id", "n"])

    counts = dict(rests.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n")).collect())  # a row for each id of the vocabulary
    documents, found_in = counts.pop(-1), np.zeros(vocabulary)
    found_in[list(counts)] = list(counts.values())
    return np.where(found_in > 1, np.log1p((documents - found_in + 0.5) / (found_in + 0.5)), 0)


def _sharded(rests: DataFrame, dtype: str, vocabulary: int) -> DataFrame:
    """``rests`` with the ``shard`` of each: one of about ``SHARD`` documents of similar content."""
    shards = -(-rests.count() // SHARD)
    if shards <= 1:
        return rests.withColumn("shard", F.lit(0).cast("long"))
    with np.errstate(divide="ignore"):
        draws = np.random.default_rng(0).exponential(size=(2, vocabulary)) / _rarity(rests, dtype, vocabulary)
    shared = rests.sparkSession.sparkContext.broadcast(draws)

    @F.pandas_udf("double")
    def place(contents: pd.Series) -> pd.Series:
        first, second = shared.value
        out = np.empty(len(contents))
        for i, content in enumerate(contents):
            ids = np.frombuffer(content, dtype=dtype)
            out[i] = int(ids[first[ids].argmin()]) * vocabulary + int(ids[second[ids].argmin()])
        return pd.Series(out)

    # whole numbers below 2^53, which doubles hold exactly
    placed = rests.withColumn("place", place("ids") * SPREAD + F.pmod(F.xxhash64("number"), F.lit(SPREAD)))
    cuts = placed.agg(F.percentile_approx("place", [i / shards for i in range(1, shards)], 20 * shards)).first()[0]
    bounds = rests.sparkSession.sparkContext.broadcast(np.array(cuts))

    @F.pandas_udf("long")
    def shard(places: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds.value, places))

    return placed.withColumn("shard", shard("place")).drop("place")


def pack(docs: DataFrame, tokenizer: str | None = None, window: int = WINDOW) -> DataFrame:
    """One row per piece of a document: its first id there, number and checksum of its ids, the
    document's number of ids, the sequence and the place in it."""
    work = Workspace(docs.sparkSession)
    encoded = work.keep(_encoded(docs, tokenizer, window).withColumn("number", F.monotonically_increasing_id()))
    tool = encoder(read_tokenizer(tokenizer))
    dtype = tool.dtype.str
    rests = _sharded(encoded.where("rest is not null"), dtype, tool.tokenizer.get_vocab_size())

    def fill(key: tuple, table: pa.Table) -> pa.Table:
        release_encoders()
        table = table.sort_by("number")
        rows = {c: table.column(c).to_pylist() for c in ("doc_id", "start", "doc_tokens")}
        documents, ids = ([np.frombuffer(r.as_buffer(), dtype=dtype) for r in table.column(c)] for c in ("rest", "ids"))
        contents = [(i, np.frombuffer(n, f"<u{len(n) // len(i)}").astype(np.int64)) for i, n in zip(ids, table.column("counts").to_pylist())]
        # sequences of shards have odd numbers, those of whole windows even ones
        out = [(rows["doc_id"][d], rows["start"][d] + at, n, _crc(documents[d][at:at + n]), rows["doc_tokens"][d], 2 * ((key[0].as_py() << 32) + number) + 1, place)
               for d, at, n, number, place in fill_windows(list(map(len, documents)), contents, window)]
        return pa.table([pa.array(c, pa.int64()) for c in zip(*out)], [f.split()[0] for f in PIECES.split(", ")])

    packed = rests.select("shard", "number", "doc_id", "start", "doc_tokens", "rest", "ids", "counts").groupBy("shard").applyInArrow(fill, PIECES)
    whole = encoded.where("rest is null").select("doc_id", "start", "length", "ids_crc32", "doc_tokens", (F.col("number") * 2).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return whole.union(packed)
