"""Alignment of two tokenizers over the same documents.

Both tokenizers cut a text, written with a leading space, into byte ranges.  Where a token of each
ends at the same byte, the tokens before it close a group: the shortest stretches that both
vocabularies can spell.  Every token of one side is linked to every token of the other side in its
group.  How many documents hold a pair of ids linked tells which ids correspond, for example to carry
embeddings or token-level labels from one vocabulary to the other.

Documents are aligned in slices of about ``SLICE`` characters, as Arrow columns: texts become lists of
pieces, pieces lists of ids, and flattened lists with their parent indices give one row per token.
Token ends are cumulative byte lengths within each document, and a hash join on document and end finds
the shared ones.  Each slice counts its own documents per pair; Spark adds these counts up and hands
every slice the totals of the pairs it holds, so the table of pairs is never sent anywhere whole.

Neither tokenizer joins what lies on both sides of a space after a non-space.  So texts are encoded in
such pieces, each different piece of a slice once.

Defined cases: null and empty texts, and texts that one of the vocabularies can't give back byte by byte
(such as those with U+2581, which the second one reads as a space), have no tokens: their numbers are
zero and their groups empty.  Strings of special tokens are ordinary text.  Rows with a repeated or null
doc_id stay separate rows and count as documents of their own; further columns are ignored; an empty
table gives no rows.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from staylens.llm.storage import Workspace
from staylens.llm.tokens import byte_symbols, read_tokenizer

PIECE_FILE = "piece_bpe_32k.model"
#: Characters of text that are aligned at once; a longer document is a slice of its own.
SLICE = 1 << 20
#: Stands for a space in the second vocabulary.
SPACE_MARK = "▁"

#: How byte-level BPE cuts a text before it merges bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

COUNTS = ["n_a", "n_b", "n_groups", "n_links"]
#: One row per document, and one per slice with its pairs and in how many documents each is linked.
_ROWS = pa.schema([
    ("slice", pa.int64()), ("doc_id", pa.int64()), *((c, pa.int64()) for c in COUNTS), ("groups", pa.string()),
    ("n_pairs", pa.int64()), ("pairs", pa.binary()), ("times", pa.binary()),
    ("ids_a", pa.list_(pa.int32())), ("ids_b", pa.list_(pa.int32())), ("docs", pa.list_(pa.int64()))])
_TYPES = ("slice long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, n_pairs long, pairs binary, times binary, "
          "ids_a array<int>, ids_b array<int>, docs array<long>")
RESULT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"

_SPLIT = re.compile(r"(?<=\S) ")


def default_pieces() -> str:
    """Path of the piece model in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_FILE)


def _lists(values: pa.Array, sizes: np.ndarray) -> pa.Array:
    """``values`` cut into consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), values)


def _id_lists(ids: list[list[int]]) -> pa.Array:
    return _lists(pa.array(np.fromiter(chain.from_iterable(ids), np.int32)), np.fromiter(map(len, ids), np.int64, len(ids)))


class ByteVocabulary:
    """A byte-level BPE vocabulary whose ids follow the order of its merges: the ids of pieces and the
    bytes of ids."""

    def __init__(self, content: str):
        spec = json.loads(content)
        if spec["pre_tokenizer"]["type"] != "ByteLevel" or spec["normalizer"]:
            raise ValueError("the first vocabulary must be plain byte-level BPE")
        values = {symbol: byte for byte, symbol in byte_symbols().items()}
        spelled = {i: bytes(map(values.__getitem__, entry)) for entry, i in spec["model"]["vocab"].items()}
        special = {t["id"] for t in spec["added_tokens"]}
        ranks = {entry: i for i, entry in spelled.items() if i not in special}
        # much faster on single pieces than the library that the file is written for
        self.encoding = tiktoken.Encoding("pieces", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.bytes = pa.array([spelled.get(i, b"") for i in range(max(spelled) + 1)], pa.binary())

    def encode(self, pieces: list[str]) -> pa.Array:
        """A list of ids for each piece, read with a space before it."""
        return _id_lists([self.encoding.encode_ordinary(" " + p) for p in pieces])


class PieceVocabulary:
    """A sentence-piece vocabulary, which adds the leading space itself."""

    def __init__(self, content: bytes):
        self.model = SentencePieceProcessor(model_proto=content)
        size = self.model.get_piece_size()
        names = [self.model.id_to_piece(i) for i in range(size)]
        self.bytes = pa.array([bytes([int(n[3:-1], 16)]) if self.model.is_byte(i) else n.replace(SPACE_MARK, " ").encode() for i, n in enumerate(names)], pa.binary())
        self.space = [self.model.piece_to_id(SPACE_MARK)]

    def encode(self, pieces: list[str]) -> pa.Array:
        """A list of ids for each piece, read with a space before it."""
        return _id_lists([found or self.space for found in self.model.encode(pieces, num_threads=1)])


class Tokens:
    """One row per token of a slice: its id, document, end in bytes and, once known, its group."""

    def __init__(self, vocabulary, encoded: pa.Array, pieces: pa.Array, documents: np.ndarray):
        lists = encoded.take(pieces)
        self.ids = lists.flatten()
        self.documents = documents[pc.list_parent_indices(lists).to_numpy()]
        ends = np.cumsum(pc.binary_length(vocabulary.bytes).to_numpy()[self.ids.to_numpy()], dtype=np.int64)
        first = np.flatnonzero(np.diff(self.documents, prepend=-1))
        before = np.zeros(self.documents.max(initial=-1) + 1, np.int64)
        before[self.documents[first]] = np.append(0, ends)[first]
        self.ends = ends - before[self.documents]

    def keys(self, row: str) -> pa.Table:
        return pa.table({"document": self.documents, "end": self.ends, row: np.arange(len(self.ends))})

    def close_groups(self, rows: np.ndarray) -> None:
        """Number the groups; ``rows`` are the last tokens of each, in any order."""
        last = np.zeros(len(self.ends), np.int64)
        last[rows] = 1
        self.groups = np.cumsum(last) - last
        self.sizes = np.diff(np.flatnonzero(last), prepend=-1)

    def grouped_ids(self, name: str) -> pa.Table:
        """How often each id occurs in each group."""
        return pa.table({"group": self.groups, name: self.ids}).group_by(["group", name], use_threads=False).aggregate([([], "count_all")]).rename_columns(["group", name, f"times_{name}"])

    def texts(self) -> pa.Array:
        """Ids of each group, joined by commas."""
        return pc.binary_join(_lists(self.ids.cast(pa.string()), self.sizes), ",")


def _readable(vocabulary, encoded: pa.Array, spelled: pa.Array) -> np.ndarray:
    """Whether the tokens of each piece give back its bytes."""
    found = pc.binary_join(pa.ListArray.from_arrays(encoded.offsets, vocabulary.bytes.take(encoded.values)), b"")
    return pc.equal(found, spelled).to_numpy(zero_copy_only=False)


def align(texts: list[str | None], a: ByteVocabulary, b: PieceVocabulary) -> tuple[dict[str, np.ndarray], list[str], pa.Table]:
    """Numbers of each text, its groups as text, and a table of its linked id pairs with the
    number of links (document, a, b, times)."""
    lists = pa.array([_SPLIT.split(t) if t else [] for t in texts], pa.list_(pa.string()))
    documents = pc.list_parent_indices(lists).to_numpy()
    pieces = lists.flatten().dictionary_encode()
    different = pieces.dictionary.to_pylist()
    spelled = pc.binary_join_element_wise("", pieces.dictionary, " ").cast(pa.binary())
    encoded = [v.encode(different) for v in (a, b)]
    lost = ~(_readable(a, encoded[0], spelled) & _readable(b, encoded[1], spelled))[pieces.indices.to_numpy()]
    kept = ~np.isin(documents, documents[lost])
    sides = [Tokens(v, e, pieces.indices.filter(pa.array(kept)), documents[kept]) for v, e in zip((a, b), encoded)]

    shared = sides[0].keys("row_a").join(sides[1].keys("row_b"), ["document", "end"], join_type="inner", use_threads=False)
    for side, row in zip(sides, ("row_a", "row_b")):
        side.close_groups(shared[row].to_numpy())
    owner = sides[0].documents[np.cumsum(sides[0].sizes) - 1]  # document of each group
    links = sides[0].grouped_ids("a").join(sides[1].grouped_ids("b"), "group", join_type="inner", use_threads=False)
    links = pa.table({"document": owner[links["group"].to_numpy()], "a": links["a"], "b": links["b"], "times": pc.multiply(links["times_a"], links["times_b"])})
    links = links.group_by(["document", "a", "b"], use_threads=False).aggregate([("times", "sum")]).rename_columns(["document", "a", "b", "times"])

    n = len(texts)
    n_groups = np.bincount(owner, minlength=n)
    numbers = {"n_a": np.bincount(sides[0].documents, minlength=n), "n_b": np.bincount(sides[1].documents, minlength=n), "n_groups": n_groups,
               "n_links": np.bincount(owner, weights=sides[0].sizes * sides[1].sizes, minlength=n).astype(np.int64)}
    groups = pc.binary_join(_lists(pc.binary_join_element_wise(sides[0].texts(), sides[1].texts(), "|"), n_groups), ";")
    return numbers, groups.to_pylist(), links


def _packed(values: np.ndarray, ends: np.ndarray) -> list[bytes]:
    """Consecutive runs of numbers, in as few bytes a number as the largest one needs."""
    values = values.astype(np.min_scalar_type(int(values.max(initial=0))))
    return [values[i:j].tobytes() for i, j in zip(np.append(0, ends), ends)]


def _unpacked(data: bytes, n: int) -> np.ndarray:
    return np.frombuffer(data, f"<u{len(data) // n}") if n else np.zeros(0, np.uint8)


def _slice_rows(number: int, doc_ids: list, texts: list, a: ByteVocabulary, b: PieceVocabulary) -> Iterator[pa.RecordBatch]:
    numbers, groups, links = align(texts, a, b)
    links = links.sort_by("document")
    n_pairs = np.bincount(links["document"].to_numpy(), minlength=len(texts))
    ends = np.cumsum(n_pairs)
    pairs = pc.add(pc.shift_left(links["a"].cast(pa.int64()), 32), links["b"].cast(pa.int64())).combine_chunks().dictionary_encode()
    counted = pa.table({"pair": pairs.indices}).group_by("pair", use_threads=False).aggregate([([], "count_all")]).sort_by("pair")
    yield _batch(len(texts), slice=[number] * len(texts), doc_id=doc_ids, **numbers, groups=[hashlib.sha256(g.encode()).hexdigest() if g else "" for g in groups],
                 n_pairs=n_pairs, pairs=_packed(pairs.indices.to_numpy(), ends), times=_packed(links["times"].to_numpy(), ends))
    ids = pairs.dictionary.to_numpy()
    yield _batch(1, slice=[number], ids_a=[ids >> 32], ids_b=[ids & 0xffffffff], docs=[counted["count_all"].to_numpy()])


def _batch(rows: int, **columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(rows, f.type) for f in _ROWS], schema=_ROWS)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list]]:
    doc_ids, texts, size = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            text = text.as_py()
            if texts and size + len(text or "") > SLICE:
                yield doc_ids, texts
                doc_ids, texts, size = [], [], 0
            doc_ids.append(doc_id)
            texts.append(text)
            size += len(text or "")
    if texts:
        yield doc_ids, texts


_VOCABULARIES: dict[int, tuple[ByteVocabulary, PieceVocabulary]] = {}


def _vocabularies(contents: tuple[str, bytes]) -> tuple[ByteVocabulary, PieceVocabulary]:
    """The worker's vocabularies for these files; later tasks of the worker reuse them."""
    key = hash(contents)
    if key not in _VOCABULARIES:
        _VOCABULARIES[key] = ByteVocabulary(contents[0]), PieceVocabulary(contents[1])
    return _VOCABULARIES[key]


def _weigh(documents: pa.Table, pairs: pa.Table) -> pa.Table:
    """Sums over the links of each document of a slice, from the totals of the slice's pairs."""
    place = pairs["pair"].to_numpy()
    n, best = np.zeros(len(place), np.int64), np.zeros(len(place), np.int64)
    n[place], best[place] = pairs["n"].to_numpy(), pairs["best"].to_numpy()
    sums = []
    for size, links, times in zip(documents["n_pairs"].to_pylist(), documents["pairs"].to_pylist(), documents["times"].to_pylist()):
        links, times = _unpacked(links, size), _unpacked(times, size).astype(np.int64)
        sums.append((int(best[links] @ times), int(n[links] @ times)))
    n_best, count_sum = (pa.array([s[i] for s in sums], pa.int64()) for i in range(2))
    return pa.table([documents["doc_id"], *(documents[c] for c in COUNTS), n_best, count_sum, documents["groups"]], names=["doc_id", *COUNTS, "n_best", "count_sum", "groups_sha256"])


def align_tokenizers(docs: DataFrame, tokenizer: str | None = None, pieces: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Aligns a byte-level BPE file (A) and a sentence-piece model (B) over ``text`` of all rows.

    The first result has a row per document: numbers of tokens, groups and links (``n_a`` to ``n_links``),
    ``n_best`` (links to the partner that the A id is linked with in most documents, ties included),
    ``count_sum`` (documents that hold the pair, summed over the links) and ``groups_sha256``, a digest of
    its groups written as ``a1,a2|b1;a3|b2,b3``.  The second is the dictionary of linked ids: ``a``, ``b``,
    the number of documents ``n`` that hold them linked, and whether ``b`` is a ``best`` partner of ``a``.
    """
    spark = docs.sparkSession
    with open(pieces or default_pieces(), "rb") as f:
        contents = spark.sparkContext.broadcast((read_tokenizer(tokenizer), f.read()))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for i, (doc_ids, texts) in enumerate(_slices(batches)):
            yield from _slice_rows(first + i, doc_ids, texts, *_vocabularies(contents.value))

    # stored, since both results must come from one cut into slices
    stored = Workspace(spark).keep(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(rows, _TYPES))
    found = (stored.where("docs is not null").select("slice", F.posexplode(F.arrays_zip("ids_a", "ids_b", "docs")).alias("pair", "x"))
             .select("slice", "pair", F.col("x.ids_a").alias("a"), F.col("x.ids_b").alias("b"), "x.docs"))
    counts = found.groupBy("a", "b").agg(F.sum("docs").alias("n"))
    dictionary = counts.join(counts.groupBy("a").agg(F.max("n").alias("most")), "a").select("a", "b", "n", (F.col("n") == F.col("most")).alias("best"))
    totals = found.join(dictionary, ["a", "b"]).select(F.col("slice").alias("of_slice"), "pair", "n", F.col("best").cast("long").alias("best"))
    documents = stored.where("docs is null").select("slice", "doc_id", *COUNTS, "groups", "n_pairs", "pairs", "times")
    return documents.groupBy("slice").cogroup(totals.groupBy("of_slice")).applyInArrow(_weigh, RESULT), dictionary
