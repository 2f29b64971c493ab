"""Removal of long strings that occur more than once anywhere in a collection.

Each byte covered by a string of ``length`` bytes that also starts elsewhere is removed.  Suffixes
in sorted order put equal strings side by side, but only few suffixes of a collection can have an
equal one, so most are never sorted:

1. Every window of ``length`` bytes holds an anchor: the ``ANCHOR``-byte string in it with the
   smallest hash.  Equal windows have equal anchors at the same place, so windows are compared only
   where anchors are equal.  The windows of one anchor form a stretch of text.
2. Stretches that occur twice as a whole, with the anchor at the same place in them, are repeated;
   anchors with one stretch are not.  (In a text like "ababab" one stretch has several equal anchors.)
3. The other stretches are sorted suffix by suffix, one anchor at a time, in two stages: suffixes
   smaller than their successors are sorted directly, the rest are induced by one scan over the
   buckets of first bytes.  Neighbours with a common prefix of ``length`` bytes are repeated.
4. An anchor with very many different stretches (a passage that a large part of the texts shares) is
   first split: half of its windows share a longer core than the anchor, so it is filed anew under
   each half's core, again and again, until few stretches are left or one window alone.

Equal texts are repeated as a whole and count as one text in the other steps.

Defined cases: a null text counts as empty; texts under ``length`` bytes keep all; rows with a
repeated or null doc_id stay separate; further columns are ignored; an empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.llm.storage import Workspace

LENGTH = 400
#: Bytes of an anchor; longer ones are shared by fewer unequal windows, but there are more of them.
ANCHOR = 300
#: Different stretches of one anchor that are sorted together.
MOST_SORTED = 256
#: Stretches, of any anchors, from which on a sort starts.
SORTED_AT_ONCE = 64
#: Anchors from which on a task hands them over.
SENT_AT_ONCE = 20_000
#: Odd base of the rolling hash modulo 2**64.
BASE = 0x9E3779B97F4A7C15
#: Odd factor that spreads the hash's low bits.
MIX = 0xD6E8FEB86659FD93


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS = {"up": _powers(BASE, 1 << 16), "down": _powers(pow(BASE, -1, 1 << 64), 1 << 16)}


def _grown(which: str, n: int) -> np.ndarray:
    if len(_POWERS[which]) < n:
        _POWERS[which] = _powers(BASE if which == "up" else pow(BASE, -1, 1 << 64), 2 * n)
    return _POWERS[which][:n]


def string_hashes(data: bytes, size: int) -> np.ndarray:
    """Hash of the string of ``size`` bytes that starts at each place."""
    text = np.frombuffer(data, dtype=np.uint8).astype(np.uint64)
    sums = np.zeros(len(text) + 1, dtype=np.uint64)
    np.cumsum(text * _grown("up", len(text)), out=sums[1:])
    hashes = (sums[size:] - sums[:-size]) * _grown("down", len(text) - size + 1)
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(MIX)
    return hashes ^ (hashes >> np.uint64(32))


def _sliding(least: np.ufunc, values: np.ndarray, span: int, padding: np.uint64) -> np.ndarray:
    """Minimum or maximum of each ``span`` neighbouring values."""
    blocks = np.append(values, np.full(-len(values) % span, padding)).reshape(-1, span)
    ahead = least.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = least.accumulate(blocks, axis=1).ravel()
    return least(ahead[:len(values) - span + 1], behind[span - 1:len(values)])


def anchors(data: bytes, length: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the strings of ``size`` bytes that are the smallest in some window."""
    if len(data) < length:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
    hashes, span = string_hashes(data, size), length - size + 1
    least = _sliding(np.minimum, hashes, span, ~np.uint64(0))
    # every window that holds a place has at most its hash; an anchor has that of one of them
    edge = np.zeros(span - 1, dtype=np.uint64)
    places = np.nonzero(_sliding(np.maximum, np.concatenate([edge, least, edge]), span, np.uint64(0)) == hashes)[0]
    return places, hashes[places]


def sorted_suffixes(text: bytes, ends: np.ndarray, until: np.ndarray) -> list[int]:
    """Places of ``text`` in the order of the suffixes that start there.

    ``text`` is made of parts that end at ``ends``; a suffix ends with its part.  Places of a part
    from its ``until`` on may be missing.
    """
    letters, places, sizes = np.frombuffer(text, dtype=np.uint8), np.arange(len(text)), np.diff(ends, prepend=0)
    # a suffix compares with its successor as its first letter does with the next different one
    change = np.sign(np.diff(letters.astype(np.int16), append=0))
    change[ends - 1] = -1
    following = np.minimum.accumulate(np.where(change != 0, places, len(text))[::-1])[::-1]
    smaller = change[following] > 0
    # the first place from ``until`` on that is smaller than its successor starts the induction
    stops = np.append(np.minimum.accumulate(np.where(smaller, places, len(text))[::-1])[::-1], len(text))[until]
    closing = ends[stops >= ends]
    direct = np.nonzero(smaller & (places <= np.repeat(stops, sizes)))[0]
    suffixes = [text[p:end] for p, end in zip(direct.tolist(), np.repeat(ends, sizes)[direct].tolist())]
    seeds: list[list[int]] = [[] for _ in range(256)]
    for i in sorted(range(len(suffixes)), key=suffixes.__getitem__):
        seeds[suffixes[i][0]].append(int(direct[i]))

    induces = np.append(False, ~smaller[:-1])
    induces[ends[:-1]] = False
    induces = induces.tobytes()
    buckets: list[list[int]] = [[] for _ in range(256)]
    for p in (closing - 1).tolist():
        buckets[text[p]].append(p)
    order: list[int] = []
    for bucket, own in zip(buckets, seeds):
        for part in (bucket, own):  # the first one grows while it is scanned
            for p in part:
                if induces[p]:
                    buckets[text[p - 1]].append(p - 1)
            order += part
    return order


def repeated_starts(stretches: list[tuple[bytes, int, bytes]], length: int) -> list[tuple[bytes, int, int]]:
    """Strings of ``length`` bytes that occur at two places or more: text, first and last start of
    each run of them.

    A stretch is (text it is from, its place there, its bytes); stretches may overlap.
    """
    stretches = [s for s in stretches if len(s[2]) >= length]
    if not stretches:
        return []
    text = b"".join(s[2] for s in stretches)
    ends = np.cumsum([len(s[2]) for s in stretches])
    order = np.array(sorted_suffixes(text, ends, ends - length + 1))
    owner = np.searchsorted(ends, order, side="right")
    whole = order + length <= ends[owner]
    order, owner = order[whole], owner[whole]
    numbers = {t: i for i, t in enumerate(dict.fromkeys(s[0] for s in stretches))}
    origin = np.array([(numbers[t] << 32) + place for t, place, _ in stretches]) - np.append(0, ends[:-1])
    spots = origin[owner] + order
    # whether neighbours have a common prefix of ``length`` bytes; its hash rules most of them out
    hashes = string_hashes(text, length)[order]
    common = hashes[1:] == hashes[:-1]
    for i in np.flatnonzero(common):
        common[i] = text[order[i]:order[i] + length] == text[order[i + 1]:order[i + 1] + length]
    starts = np.nonzero(np.append(True, ~common))[0]
    several = np.minimum.reduceat(spots, starts) != np.maximum.reduceat(spots, starts)
    found = np.unique(spots[np.repeat(several, np.diff(starts, append=len(spots)))])
    gaps = np.nonzero(np.diff(found) != 1)[0]
    texts, bounds = list(numbers), (1 << 32) - 1
    firsts, lasts = found[np.append(0, gaps + 1)[:len(found)]], found[np.append(gaps, len(found) - 1)[:len(found)]]
    return [(texts[a >> 32], a & bounds, b & bounds) for a, b in zip(firsts.tolist(), lasts.tolist())]


def _batch(rows: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[] for _ in names]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def _bunches(rows: Iterable[tuple], least: int) -> Iterator[list[tuple]]:
    """Rows without their keys, in lists of ``least`` rows or more that hold all rows of their keys."""
    bunch: list[tuple] = []
    for _, group in groupby(rows, lambda r: r[0]):
        bunch += [r[1:] for r in group]
        if len(bunch) >= least:
            yield bunch
            bunch = []
    if bunch:
        yield bunch


def _text_id() -> Column:
    return F.unhex(F.md5(F.coalesce("text", F.lit("")).cast("binary")))


def _anchored(docs: DataFrame, length: int, size: int) -> DataFrame:
    """One row for each anchor: its hash, the hash of its stretch and of its place there, its text and place."""
    names = ["key", "whole", "text_id", "place", "doc_id"]

    def joined(texts: list[tuple]) -> pa.RecordBatch:
        places, keys, wholes, text_ids, doc_ids = zip(*texts)
        owner = pa.array(np.repeat(np.arange(len(texts)), [len(p) for p in places]))
        columns = [pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.concatenate(wholes).view(np.int64)), pa.array(text_ids, pa.binary()).take(owner),
                   pa.array(np.concatenate(places).astype(np.int32)), pa.array(doc_ids, pa.int64()).take(owner)]
        return pa.RecordBatch.from_arrays(columns, names)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, waiting = [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                data = (text.as_py() or "").encode("utf-8")
                places, hashes = anchors(data, length, size)
                if not len(places):
                    continue
                wholes = [xxhash.xxh3_64_intdigest(data[max(p - length + size, 0):p + length], seed=min(p, length - size)) for p in places.tolist()]
                texts.append((places, hashes, np.array(wholes, dtype=np.uint64), hashlib.md5(data).digest(), doc_id))
                waiting += len(places)
                if waiting >= SENT_AT_ONCE:
                    yield joined(texts)
                    texts, waiting = [], 0
        if texts:
            yield joined(texts)

    return docs.select("doc_id", "text").mapInArrow(find, "key long, whole long, text_id binary, place int, doc_id long")


def _spot() -> Column:
    """A number for a place of a text: numbers are aggregated without sorting."""
    return F.xxhash64("text_id", "place")


def _classes(rows: DataFrame) -> DataFrame:
    """Different stretches of the keys that occur at several places: whether the stretch itself is
    repeated, one of its places, and the number of different stretches of the key."""
    stretches = rows.groupBy("key", "whole").agg(F.min("spot").alias("chosen"), F.max("spot").alias("other"))
    stretches = stretches.select("key", "whole", "chosen", (F.col("chosen") != F.col("other")).alias("repeated"))
    keys = stretches.groupBy("key").agg(F.count("*").alias("different"), F.max("repeated").alias("any"))
    return stretches.join(keys.where((F.col("different") > 1) | F.col("any")), "key").drop("any")


def _cut_out(docs: DataFrame, spots: DataFrame, length: int, size: int) -> DataFrame:
    """The stretches around the given anchors, from the texts that hold them."""
    wanted = spots.groupBy("doc_id", "text_id").agg(F.collect_list(F.struct("key", "place")).alias("spots"))
    texts = docs.select(F.col("doc_id").alias("id"), F.col("text"), _text_id().alias("own"))
    same = F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("own") == F.col("text_id"))
    names, types = ["key", "text_id", "place", "start", "data"], [pa.int64(), pa.binary(), pa.int32(), pa.int32(), pa.binary()]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, text_id, spots in zip(*(batch.column(i) for i in range(3))):
                data, text_id = (text.as_py() or "").encode("utf-8"), text_id.as_py()
                rows = [(s["key"], text_id, s["place"], max(s["place"] - length + size, 0)) for s in spots.as_py()]
                yield _batch([(*r, data[r[3]:r[2] + length]) for r in rows], names, types)

    joined = texts.join(wanted, same).select("text", "text_id", "spots")
    return joined.mapInArrow(cut, "key long, text_id binary, place int, start int, data binary")


def _sorted_groups(stretches: DataFrame, length: int) -> DataFrame:
    """Repeated windows among the stretches of each key: text, first and last start."""
    names, types = ["text_id", "first", "last"], [pa.binary(), pa.int32(), pa.int32()]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(batch.column(i).to_pylist() for i in range(4)))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bunch in _bunches(rows(batches), SORTED_AT_ONCE):
            yield _batch(repeated_starts(bunch, length), names, types)

    together = stretches.select("key", "text_id", "start", "data").repartition("key").sortWithinPartitions("key")
    return together.mapInArrow(compare, "text_id binary, first int, last int")


def _halved(stretches: DataFrame, length: int) -> DataFrame:
    """Each stretch as two, under keys made from what all windows of a half have in common.  ``low``
    and ``high`` bound how far before the anchor the windows start."""
    middle = F.floor((F.col("low") + F.col("high")) / 2).cast("int")
    halves = F.array(F.struct(F.col("low").alias("low"), middle.alias("high")), F.struct((middle + 1).alias("low"), F.col("high").alias("high")))
    rows = stretches.select("key", "text_id", "place", "start", "data", F.explode(halves).alias("half"))
    low, high = F.col("half.low"), F.col("half.high")
    first = F.greatest(F.col("start"), F.col("place") - high)
    last = F.least(F.col("start") + F.length("data") - length, F.col("place") - low)
    core = F.substring(F.col("data"), F.col("place") - low - F.col("start") + 1, length - high + low)
    rows = rows.select(F.when((low <= high) & (first <= last), F.xxhash64("key", low, high, core)).alias("key"), "text_id", "place", first.alias("start"),
                       F.substring(F.col("data"), first - F.col("start") + 1, last - first + length).alias("data"), low.alias("low"), high.alias("high"))
    return rows.where("key is not null")


def repeated_windows(docs: DataFrame, work: Workspace, length: int = LENGTH, size: int = ANCHOR) -> DataFrame:
    """text_id, first and last start of runs of repeated windows; runs may overlap.  The result reads
    tables in ``work``."""
    stored = work.keep(_anchored(docs, length, size))
    rows = stored.withColumn("spot", _spot())  # not stored: it is half as long as all the rest
    classes = work.keep(_classes(rows))
    start = F.greatest(F.col("place") - (length - size), F.lit(0))
    known = work.keep(rows.join(classes, ["key", "whole"]))
    work.drop(stored)
    # the last window of a stretch starts at the anchor or where the text ends
    whole = known.where("repeated").select("text_id", start.alias("first"), F.col("place").alias("last")).distinct()
    chosen = known.where("different > 1 and spot = chosen").groupBy("key", "text_id", "place").agg(F.min("doc_id").alias("doc_id"))
    stretches = work.keep(_cut_out(docs, chosen, length, size).dropDuplicates(["key", "text_id", "place"]))
    crowded = classes.where(F.col("different") > MOST_SORTED).select("key").distinct()
    found = [whole, _sorted_groups(stretches.join(crowded, "key", "left_anti"), length)]
    left = work.keep(stretches.join(crowded, "key", "left_semi").select("*", F.lit(0).alias("low"), F.lit(length - size).alias("high")))
    while not left.isEmpty():
        halves = work.keep(_halved(left, length).withColumn("whole", F.xxhash64("data", F.col("place") - F.col("start"))).withColumn("spot", _spot()))
        known = halves.join(_classes(halves), ["key", "whole"])
        again = known.where("repeated")
        found.append(again.select("text_id", F.col("start").alias("first"), (F.col("start") + F.length("data") - length).cast("int").alias("last")))
        open_ = work.keep(known.where("different > 1 and spot = chosen").select(*left.columns, (F.col("different") > MOST_SORTED).alias("crowded")))
        found.append(_sorted_groups(open_.where("not crowded"), length))
        left = open_.where("crowded").drop("crowded")
    runs = found[0]
    for more in found[1:]:
        runs = runs.union(more)
    return runs


def remove_repeats(docs: DataFrame, length: int = LENGTH, size: int = ANCHOR) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans (runs of removed bytes) and kept (the remaining bytes) of
    every row of ``docs``."""
    work = Workspace(docs.sparkSession)
    steps = Workspace(docs.sparkSession)
    runs = work.keep(repeated_windows(docs, steps, length, size))
    steps.clear()
    copies = docs.select(_text_id().alias("text_id")).groupBy("text_id").agg(F.count("*").alias("n")).where("n > 1").select("text_id", F.lit(True).alias("copied"))
    spans = runs.groupBy("text_id").agg(F.collect_list(F.struct("first", "last")).alias("runs"))
    marks = work.keep(spans.join(copies, "text_id", "full"))
    texts = docs.select("doc_id", "text", _text_id().alias("text_id")).join(marks, "text_id", "left").select("doc_id", "text", "copied", "runs")
    names, types = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"], [pa.int64()] * 4 + [pa.binary()]

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text, copied, runs in zip(*(batch.column(i) for i in range(4))):
                data = (text.as_py() or "").encode("utf-8")
                cuts = [(0, len(data))] if copied.as_py() and len(data) >= length else [(r["first"], min(r["last"] + length, len(data))) for r in runs.as_py() or []]
                kept, at, spans = [], 0, 0
                for first, end in sorted(cuts):
                    if first > at or not spans:
                        kept.append(data[at:first])
                        spans += 1
                    at = max(at, end)
                rest = b"".join([*kept, data[at:]])
                yield _batch([(doc_id.as_py(), len(data), len(data) - len(rest), spans, rest)], names, types)

    return texts.mapInArrow(remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
