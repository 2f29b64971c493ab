"""Token-id files: flat unsigned integers plus 64-bit document offsets.

``write_token_files`` writes a folder with one pair of files for each range of documents::

    <path>/stream=0/part-00007-*.txt   ids of all documents of the range, one after another,
                                       each document closed by id 0 (uint16 or uint32)
    <path>/stream=1/part-00007-*.txt   16 bytes a document: doc_id, first id within the file

Both are plain little-endian binary that ``numpy.memmap`` maps as it is (``TokenFile``).  They
are written by Spark's text writer with zero bytes as the record separator, so they reach any
storage that Spark reaches, under Spark's commit protocol: a lost executor leaves no partial
file.  Files follow each other in ascending doc_id order; where a file starts in the whole
sequence is the prefix sum of the lengths of the files before it.

Defined cases: a null text counts as empty (its only id is the closing 0); rows with a repeated
doc_id stay separate, in the order of their texts; a null doc_id comes first; further columns are
ignored; an empty table gives no documents.
"""

from __future__ import annotations

import glob
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens.llm.tokens import encoder, read_tokenizer

ENTRY = np.dtype([("doc_id", "<i8"), ("start", "<i8")])
#: Stands for a null doc_id in the index file.
NO_ID = -(1 << 63)
IDS, INDEX = 0, 1
_FIELDS = pa.schema([("stream", pa.int32()), ("place", pa.int64()), ("record", pa.binary())])


def write_token_files(docs: DataFrame, path: str, tokenizer: str | None = None) -> None:
    """Encode ``text`` of every row of ``docs`` and write the files below ``path``."""
    content = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer))
    width = encoder(content.value).dtype.itemsize

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool, place, start = encoder(content.value), 0, 0
        for batch in batches:
            rows, size = [], 0
            for doc_id, ids in zip(batch.column(0).to_pylist(), tool.encode_all(batch.column(1)), strict=True):
                entry = np.array([(NO_ID if doc_id is None else doc_id, start)], dtype=ENTRY).tobytes()
                rows += [(IDS, place, ids), (INDEX, place, entry[:-width])]  # the separator supplies the last zero bytes
                place, start, size = place + 1, start + len(ids) // width + 1, size + len(ids)
                if size > 8 << 20:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _FIELDS)], schema=_FIELDS)
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _FIELDS)], schema=_FIELDS)

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    (ordered.mapInArrow(records, "stream int, place long, record binary")
     .sortWithinPartitions("stream", "place")
     .select("stream", F.col("record").cast("string").alias("value"))
     .write.partitionBy("stream").option("lineSep", "\0" * width).option("compression", "none").text(path))


def read_token_files(spark: SparkSession, path: str, tokenizer: str | None = None) -> DataFrame:
    """One row per document, from the files alone: doc_id, start (ids of all documents before
    it), n_tokens (with the closing id), ids_crc32 (of its ids as little-endian uint32)."""
    dtype = encoder(read_tokenizer(tokenizer)).dtype.str
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
             .withColumn("part", F.regexp_extract("path", r"part-(\d+)", 1).cast("int"))
             .withColumn("stream", F.regexp_extract("path", r"stream=(\d)", 1).cast("int")))
    lengths = files.where(F.col("stream") == IDS).select("part", (F.col("length") / np.dtype(dtype).itemsize).cast("long").alias("n"))
    # one row per file, whatever the number of documents
    bases = lengths.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("base"))
    ids = files.where(F.col("stream") == IDS).select("part", F.col("content").alias("ids"))
    index = files.where(F.col("stream") == INDEX).select("part", F.col("content").alias("entries"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for base, data, entries in zip(*(batch.column(i) for i in range(3)), strict=True):
                tokens = np.frombuffer(data.as_buffer(), dtype=dtype)
                index = np.frombuffer(entries.as_buffer(), dtype=ENTRY)
                ends = np.append(index["start"][1:], len(tokens))
                crc = [zlib.crc32(tokens[a:b].astype("<u4").tobytes()) for a, b in zip(index["start"], ends)]
                doc_id = pa.array(index["doc_id"], pa.int64(), mask=index["doc_id"] == NO_ID)
                yield pa.RecordBatch.from_arrays([doc_id, pa.array(index["start"] + base.as_py()), pa.array(ends - index["start"]), pa.array(crc, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return (bases.join(index, "part").join(ids, "part").select("base", "ids", "entries")
            .mapInArrow(documents, "doc_id long, start long, n_tokens long, ids_crc32 long"))


class TokenFile:
    """Memory-mapped pair of files of one range, for a training loader on a mounted folder."""

    def __init__(self, path: str, part: int, dtype: str = "<u2"):
        name = f"part-{part:05d}-*"
        ids, index = (glob.glob(os.path.join(path, f"stream={s}", name))[0] for s in (IDS, INDEX))
        self.ids = np.memmap(ids, dtype=dtype, mode="r")
        self.index = np.memmap(index, dtype=ENTRY, mode="r")

    def __len__(self) -> int:
        return len(self.index)

    def __getitem__(self, i: int) -> np.ndarray:
        """Ids of the i-th document of the range, with the closing id."""
        end = self.index["start"][i + 1] if i + 1 < len(self.index) else len(self.ids)
        return self.ids[self.index["start"][i]:end]
