"""Quality rules: text statistics, fixed limits and robust outliers per language and source.

The statistics of clean documents of one language and source lie close together.  Their centre and
covariance are estimated by the minimum covariance determinant: from robust centres and scales of
each statistic, the group's ``SUPPORT`` share of documents nearest to the centre is chosen again and
again and the centre and covariance are taken from these alone, until the determinant stops falling.
So junk can't stretch the estimate that should expose it, even as a tight cluster of a third of the
group.  There are two starts, and the one that ends with the smaller determinant counts.  At last
all documents near that centre give the estimate, which steadies it for small groups.
A document far from its group by Mahalanobis distance is rejected.

Everything is a DataFrame expression.  A group is never gathered: its moments are sums, and its
nearest share is cut at a distance found in a histogram of distances.

Defined cases: a null or empty text has no words and fails the fixed limits; null languages and
sources form groups of their own; groups under ``SMALLEST_GROUP`` usable documents are judged by the
estimate of their language, or else by that of all documents; with fewer documents in all there is no
estimate and no outlier; repeated rows count as often as they occur; columns of the input pass through,
except those named like the result columns, which are replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.llm.storage import Workspace

SPACE = r"[\x20\x09-\x0D]"
SPACES = " \t\n\x0b\f\r"
SYMBOLS = "[#*$%&|<>]"
WINDOW = 8
FEWEST_WORDS = 20
MOST_REPEATED_PERCENT = 30

SUPPORT = 0.5
#: The search ends here at the latest; it mostly does so earlier.
MOST_STEPS = 20
#: Least fall of the determinant's logarithm that asks for a further step.
LEAST_FALL = 0.02
#: Squared distance within which documents give the last estimate (97.5 % of a normal distribution).
NEAR = 12.83
#: Covariance of all of a normal distribution over that of its nearest SUPPORT, and of those within
#: NEAR, five dimensions.
FULL_COVARIANCE, NEAR_COVARIANCE = 1.91, 1.06
SMALLEST_GROUP = 40
#: Squared Mahalanobis distance from which a document is an outlier.
FARTHEST = 35.0
#: Least standard deviation of each transformed statistic; some are constant in clean text.
LEAST_DEVIATION = {"length": 0.5, "word_length": 0.1, "symbols": 0.05, "lines": 0.5, "repeats": 0.15}
FEATURES = list(LEAST_DEVIATION)
#: Groups are those of a language and source, of a language and of all documents (levels 0 to 2).
GROUP = ["level", "start", "lang", "source"]
STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _repeated_words(windows: Column) -> Column:
    """Words covered by windows whose hash occurs more than once; window i starts at word i."""
    placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(None)).otherwise(placed)


def text_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with ``STATISTICS``: words, their characters, symbols, lines that repeat an earlier
    one and words within repeated eight-word windows."""
    text = F.coalesce("text", F.lit(""))
    trimmed = F.btrim(text, F.lit(SPACES))
    lines = F.filter(F.split(text, "\n", -1), lambda x: F.btrim(x, F.lit(SPACES)) != "")
    rows = docs.select(
        F.struct(*[c for c in docs.columns if c not in STATISTICS]).alias("doc"),
        F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACE + "+", -1)).alias("words"),
        lines.alias("lines"),
        (F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))).cast("long").alias("n_symbols"))
    window = F.transform(F.sequence(F.lit(0), F.size("words") - WINDOW), lambda i: F.xxhash64(*[F.get("words", i + k) for k in range(WINDOW)]))
    rows = rows.select(
        "doc", "n_symbols", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size("words") >= WINDOW, window).otherwise(F.array().cast("array<long>")).alias("windows"))
    rows = rows.withColumn("placed", _repeated_words(F.col("windows")))
    twice = F.filter("placed", lambda x, i: F.coalesce(x["h"] == F.get("placed", i - 1)["h"], F.lit(False)) | F.coalesce(x["h"] == F.get("placed", i + 1)["h"], F.lit(False)))
    rows = rows.withColumn("starts", F.array_sort(F.transform(twice, lambda x: x["i"])))
    covered = F.aggregate(F.transform("starts", lambda s, i: F.least(F.lit(WINDOW), F.coalesce(F.get("starts", i + 1) - s, F.lit(WINDOW)))), F.lit(0), lambda a, b: a + b)
    return rows.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).select("doc.*", *STATISTICS)


def _features() -> dict[str, Column]:
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return {
        "length": F.log1p("n_words"), "word_length": F.log(chars / words), "symbols": F.sqrt(F.col("n_symbols") / chars),
        "lines": F.log1p(F.col("n_dup_lines")), "repeats": F.sqrt(F.col("n_repeat_words") / words),
    }


def _levels(rows: DataFrame) -> DataFrame:
    """Each row once for each group it belongs to; ``lang`` and ``source`` are null where they don't
    matter."""
    level = F.explode(F.array(*map(F.lit, range(3)))).alias("level")
    others = [c for c in rows.columns if c not in ("lang", "source")]
    return rows.select("*", level).select("level", F.when(F.col("level") < 2, F.col("lang")).alias("lang"), F.when(F.col("level") < 1, F.col("source")).alias("source"), *others)


def _same(rows: DataFrame, groups: DataFrame, keys: list[str]) -> Column:
    same = F.lit(True)
    for k in keys:
        same = same & rows[k].eqNullSafe(groups[f"g_{k}"])
    return same


def _starts(features: DataFrame) -> DataFrame:
    """Two robust estimates of each group without correlations: the middle and length of the
    shortest range that holds half of a statistic's values, and its median and quartile range."""
    twentieths = features.groupBy("level", "lang", "source").agg(
        F.count(F.lit(1)).alias("n"), *[F.percentile_approx(a, [i / 20 for i in range(21)]).alias(a) for a in FEATURES]).where(F.col("n") >= SMALLEST_GROUP)
    out = []
    for start in range(2):
        columns = [F.col("level").alias("g_level"), F.lit(start).alias("g_start"), F.col("lang").alias("g_lang"), F.col("source").alias("g_source")]
        for i, a in enumerate(FEATURES):
            ranges = [F.struct((F.col(a)[k + 10] - F.col(a)[k]).alias("length"), ((F.col(a)[k + 10] + F.col(a)[k]) / 2).alias("middle")) for k in range(11)]
            half = F.array_min(F.array(*ranges)) if start == 0 else F.struct((F.col(a)[15] - F.col(a)[5]).alias("length"), F.col(a)[10].alias("middle"))
            columns += [half["middle"].alias(f"m_{a}"), F.sqrt((half["length"] / 1.349) ** 2 + LEAST_DEVIATION[a] ** 2).alias(f"l_{a}_{a}")]
            columns += [F.lit(0.0).alias(f"l_{a}_{b}") for b in FEATURES[:i]]
        out.append(twentieths.select(*columns))
    return out[0].unionByName(out[1])


def _centred(stats: DataFrame, full: float = FULL_COVARIANCE) -> DataFrame:
    """Centre (m_) and Cholesky factor of the covariance (l_) of each group."""
    pairs = [(a, b) for i, a in enumerate(FEATURES) for b in FEATURES[: i + 1]]
    factor = stats.groupBy(*GROUP).agg(
        *[F.avg(a).alias(f"m_{a}") for a in FEATURES], *[F.avg(F.col(a) * F.col(b)).alias(f"c_{a}_{b}") for a, b in pairs])
    for i, a in enumerate(FEATURES):
        for j, b in enumerate(FEATURES[: i + 1]):
            rest = full * (F.col(f"c_{a}_{b}") - F.col(f"m_{a}") * F.col(f"m_{b}"))
            for c in FEATURES[:j]:
                rest = rest - F.col(f"l_{a}_{c}") * F.col(f"l_{b}_{c}")
            entry = F.sqrt(F.greatest(rest, F.lit(0.0)) + LEAST_DEVIATION[a] ** 2) if a == b else rest / F.col(f"l_{b}_{b}")
            factor = factor.withColumn(f"l_{a}_{b}", entry)
    return factor.select(*[F.col(k).alias(f"g_{k}") for k in GROUP], *[f"m_{a}" for a in FEATURES], *[f"l_{a}_{b}" for a, b in pairs])


def _with_distance(stats: DataFrame, groups: DataFrame, keys: list[str] = GROUP) -> DataFrame:
    """``stats`` with the squared Mahalanobis distance to the group's centre; null without one."""
    rows = stats.join(groups, _same(stats, groups, keys), "left")
    for i, a in enumerate(FEATURES):
        rest = F.col(a) - F.col(f"m_{a}")
        for b in FEATURES[:i]:
            rest = rest - F.col(f"l_{a}_{b}") * F.col(f"z_{b}")
        rows = rows.withColumn(f"z_{a}", rest / F.col(f"l_{a}_{a}"))
    return rows.select(stats["*"], sum((F.col(f"z_{a}") * F.col(f"z_{a}") for a in FEATURES), F.lit(0.0)).alias("distance"))


def _nearest(measured: DataFrame) -> DataFrame:
    """The rows of each group up to the histogram bin that completes its nearest SUPPORT."""
    binned = measured.where("distance is not null").withColumn("bin", F.floor(F.log(F.col("distance") + 1e-6) * 50))
    counts = binned.groupBy(*GROUP, "bin").count()
    group = Window.partitionBy(*GROUP)
    before = F.sum("count").over(group.orderBy("bin")) - F.col("count")
    cuts = (counts.withColumn("before", before).withColumn("all", F.sum("count").over(group))
            .where(F.col("before") < SUPPORT * F.col("all")).groupBy(*GROUP).agg(F.max("bin").alias("last")))
    cuts = cuts.select(*[F.col(k).alias(f"g_{k}") for k in GROUP], "last")
    return binned.join(cuts, _same(binned, cuts, GROUP) & (binned["bin"] <= cuts["last"]), "left_semi")


def _size(groups: DataFrame) -> DataFrame:
    """Logarithm of the covariance's determinant of each group."""
    return groups.select(*[f"g_{k}" for k in GROUP], sum((2 * F.log(f"l_{a}_{a}") for a in FEATURES), F.lit(0.0)).alias("size"))


def _estimates(features: DataFrame, work: Workspace) -> DataFrame:
    """Centre and covariance of every group of at least ``SMALLEST_GROUP`` documents."""
    leveled = _levels(features)
    members = leveled.withColumn("start", F.explode(F.array(F.lit(0), F.lit(1))))
    groups = work.keep(_centred(_nearest(_with_distance(members, work.keep(_starts(leveled))))))
    for _ in range(MOST_STEPS):
        before, groups = groups, work.keep(_centred(_nearest(_with_distance(members, groups))))
        old = _size(before).toDF(*GROUP, "old")
        if old.join(_size(groups), _same(old, _size(groups), GROUP)).where(F.col("size") < F.col("old") - LEAST_FALL).isEmpty():
            break
    best = _size(groups).groupBy("g_level", "g_lang", "g_source").agg(F.min_by("g_start", F.struct("size", "g_start")).alias("g_start")).select(*[F.col(f"g_{k}").alias(k) for k in GROUP])
    chosen = groups.join(best, _same(best, groups, GROUP), "left_semi")
    return work.keep(_centred(_with_distance(members, chosen).where(F.col("distance") < NEAR), NEAR_COVARIANCE))


def judge(measured: DataFrame) -> DataFrame:
    """Adds ``base_failed`` (outside the fixed limits), ``distance`` and ``kept`` to the rows of
    ``text_statistics``, which should be a stored table: it is read once for each step."""
    work = Workspace(measured.sparkSession)
    failed = (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    features = measured.select("lang", "source", failed.alias("failed"), *[c.cast("double").alias(a) for a, c in _features().items()]).where("not failed")
    groups = _estimates(work.keep(features), work)
    # each language and source takes the first of its levels that has an estimate
    pairs = _levels(measured.select("lang", "source").distinct().select("*", F.struct("lang", "source").alias("pair")))
    values = [c for c in groups.columns if c[:2] != "g_"]
    found = pairs.join(groups, _same(pairs, groups, ["level", "lang", "source"])).groupBy("pair").agg(F.min_by(F.struct(*values), "level").alias("own"))
    groups = work.keep(found.select(F.col("pair.lang").alias("g_lang"), F.col("pair.source").alias("g_source"), "own.*"))
    own = [c for c in measured.columns if c not in ("base_failed", "distance", "kept")]
    rows = measured.select(F.struct(*own).alias("doc"), "lang", "source", failed.alias("base_failed"), *[c.cast("double").alias(a) for a, c in _features().items()])
    kept = ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) < FARTHEST)
    return _with_distance(rows, groups, ["lang", "source"]).select("doc.*", "base_failed", "distance", kept.alias("kept"))
