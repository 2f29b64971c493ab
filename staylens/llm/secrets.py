"""Secret scans: fixed patterns plus character Markov models.

Three base patterns find assigned passwords and keys, access key ids and long hexadecimal strings.
Two first-order character models, of random strings and of ordinary identifiers, then score every
other long token; one that is far likelier as a random string is a secret too (kind ``random``).
Everything is an expression on the text column.

Defined cases: a null text counts as empty; repeated rows give equal results; columns of the input
pass through, except those named like the result columns, which are replaced.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Kinds of spans with their pattern, in the order of equal starts.
KINDS = {"assign": ASSIGN, "access": "AKIA[A-Z0-9]{14,}", "hex": "[0-9a-f]{16,}"}
SHORTEST_VALUE = 12
#: Tokens that the character models score: long, with a letter and a digit.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{20,}"
#: Words with or without a short number, and numbers, joined by separators.
ORDINARY = "^(?:(?:[A-Za-z]+[0-9]{0,4}|[0-9]{1,8})(?:[+/_=-]+|$))+$"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
#: About how many documents' identifiers and ids give the labelled samples, chosen by the hash of the id.
SAMPLE_DOCUMENTS = 3000
SMOOTHING = 5.0
#: Mean log-likelihood ratio per character from which a token counts as random.
LEAST_RATIO = 1.5
#: Spans that are gathered together.
RUN = 64
SPANS = "array<struct<start:int,rank:int,end:int,kind:string>>"
MASK = "[SECRET]"


def _none() -> Column:
    return F.array().cast(SPANS)


def _matches(text: Column, pattern: str, rank: int, kind: str) -> Column:
    """Spans of the leftmost non-overlapping matches.  What lies between them comes from a split
    at the same pattern, so the lengths add up to their places."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(1 if kind == "assign" else 0))
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("before"), found.alias("found"), value.alias("value"))

    def step(acc: Column, part: Column) -> Column:
        begin = acc["at"] + F.length(part["before"])
        end = begin + F.coalesce(F.length(part["found"]), F.lit(0))
        span = F.array(F.struct(begin.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"))).cast(SPANS)
        good = F.coalesce(F.length(part["value"]), F.lit(0)) >= SHORTEST_VALUE
        return F.struct(end.alias("at"), F.when(good, F.concat(acc["spans"], span)).otherwise(acc["spans"]).alias("spans"))

    def gather(parts: Column) -> Column:
        # a growing array is copied for each span, so spans gather in short ones first
        def run(acc: Column, i: Column) -> Column:
            part = F.aggregate(F.slice(parts, i * RUN + 1, F.lit(RUN)), F.struct(acc["at"].alias("at"), _none().alias("spans")), step)
            return F.struct(part["at"].alias("at"), F.concat(acc["runs"], F.array(part["spans"])).alias("runs"))

        start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPANS}>").alias("runs"))
        return F.flatten(F.aggregate(F.sequence(F.lit(0), F.floor((F.size(parts) - 1) / RUN).cast("int")), start, run)["runs"])

    # as the element of an array the parts are found once, not for each run
    return F.when(text.rlike(pattern), F.transform(F.array(parts), gather)[0]).otherwise(_none())


def labelled_samples(docs: DataFrame) -> DataFrame:
    """Random strings (keys made by hashing ids) and ordinary identifiers from as many documents.

    Ordinary are the long tokens of the whole texts that consist of words and numbers, and the paths, dated names and versioned names that
    people make of such words; texts that hold few of these would otherwise make every digit look random."""
    cut = int(min(1.0, SAMPLE_DOCUMENTS / max(docs.count(), 1)) * (1 << 20))
    found = F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit("[A-Za-z0-9+/_=-]{6,}"), F.lit(0))
    chosen = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) <= cut).select(F.xxhash64("doc_id").alias("h"), F.filter(found, lambda w: w.rlike(ORDINARY)).alias("words"))
    digest = F.sha2(F.col("h").cast("string"), 256)
    random = F.array(F.base64(F.unhex(digest)), digest)

    def made(word: Column, i: Column) -> Column:
        other, number = F.coalesce(F.get("words", i + 1), word), F.pmod(F.xxhash64(word, i), F.lit(10_000)).cast("int")
        day = F.date_format(F.date_add(F.lit("2000-01-01").cast("date"), number), "yyyy/MM/dd")
        version = F.concat_ws("-", F.floor(number / 1000), F.floor(number / 100) % 10, number % 10)
        return F.element_at(F.array(F.concat_ws("/", word, day, other), F.concat_ws("-", word, other, version), F.concat_ws("/", word, F.concat(other, number % 10), other), F.concat_ws("_", word, F.year(F.lit("2000-01-01").cast("date") + number), other)), number % 4 + 1)

    ordinary = F.concat("words", F.transform(F.filter("words", lambda w, i: i % 4 == 0), made))
    return chosen.select(F.explode(random).alias("value"), F.lit(True).alias("random")).union(chosen.select(F.explode(ordinary), F.lit(False)))


def character_ratios(samples: DataFrame) -> np.ndarray:
    """Log-likelihood ratios (random over ordinary) of each character after each other one.

    ``samples`` has value and random.  The table has one cell for each pair of the alphabet,
    whatever the number of samples.  Rare pairs are smoothed by how often their second character
    occurs.
    """
    letters = F.transform(F.sequence(F.lit(1), F.greatest(F.lit(1), F.length("value") - 1)), lambda i: F.substring("value", i, F.lit(2)))
    pairs = samples.select("random", F.explode(letters).alias("pair"))
    counts = np.zeros((2, len(ALPHABET), len(ALPHABET)))
    place = {c: i for i, c in enumerate(ALPHABET)}
    known = pairs.where(F.col("pair").rlike("^[A-Za-z0-9+/_=-]{2}$")).groupBy("random", "pair").count()
    for random, pair, n in known.collect():
        counts[int(random), place[pair[0]], place[pair[1]]] += n
    single = counts.sum(axis=1, keepdims=True) + 0.5
    single /= single.sum(axis=2, keepdims=True)
    likely = np.log((counts + SMOOTHING * single) / (counts.sum(axis=2, keepdims=True) + SMOOTHING))
    return likely[1] - likely[0]


def _mean_ratio(token: Column, ratios: np.ndarray) -> Column:
    """Mean log-likelihood ratio over the characters of a token of the alphabet."""
    table = F.lit(ratios.ravel())

    def ratio(i: Column) -> Column:
        first, second = (F.instr(F.lit(ALPHABET), F.substring(token, i + k, F.lit(1))) - 1 for k in (0, 1))
        return F.get(table, first * len(ALPHABET) + second)

    pairs = F.length(token) - 1
    return F.aggregate(F.sequence(F.lit(1), pairs), F.lit(0.0), lambda total, i: total + ratio(i)) / pairs


def find_secrets(docs: DataFrame, ratios: np.ndarray | None = None) -> DataFrame:
    """``docs`` with ``secrets``: spans (start, rank, end, kind) in code points, end exclusive, by
    start and then kind.  ``ratios`` come from ``character_ratios``; without them the models are
    trained on the documents themselves."""
    if ratios is None:
        ratios = character_ratios(labelled_samples(docs))
    text = F.coalesce("text", F.lit(""))
    base = F.concat(*[_matches(text, pattern, rank, kind) for rank, (kind, pattern) in enumerate(KINDS.items())])
    tokens = F.arrays_zip(_matches(text, CANDIDATE, len(KINDS), "random").alias("span"), F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0)).alias("token"))
    likely = F.filter(tokens, lambda t: (_mean_ratio(t["token"], ratios) >= LEAST_RATIO) & ~F.exists("base", lambda b: (b["start"] < t["span"]["end"]) & (b["end"] > t["span"]["start"])))
    more = F.when(text.rlike(CANDIDATE), F.transform(likely, lambda t: t["span"])).otherwise(_none())
    rows = docs.select(F.struct(*[c for c in docs.columns if c != "secrets"]).alias("doc"), base.alias("base"), F.col("text"))
    return rows.select("doc.*", F.array_sort(F.concat("base", more)).alias("secrets"))


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(found: DataFrame) -> DataFrame:
    """Counts and places of the secrets of each document, without its text."""
    base = F.filter("secrets", lambda s: s["kind"] != "random")
    kinds = F.transform("secrets", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(spans_text(base), 256).alias("base_sha256"), spans_text(F.col("secrets")).alias("spans"))


def mask_secrets(found: DataFrame) -> DataFrame:
    """The documents with each secret in ``text`` replaced by a mark; ``secrets`` is dropped."""
    text = F.col("text")

    def step(acc: Column, s: Column) -> Column:
        fresh = F.concat(acc["out"], F.substring(text, acc["at"] + 1, s["start"] - acc["at"]), F.lit(MASK))
        return F.struct(F.greatest(acc["at"], s["end"]).alias("at"), F.when(s["start"] >= acc["at"], fresh).otherwise(acc["out"]).alias("out"))

    done = F.aggregate("secrets", F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step)
    rest = F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text)))
    return found.withColumn("text", F.when(F.size("secrets") > 0, rest).otherwise(text)).drop("secrets")
