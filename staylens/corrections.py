"""Published reports kept up to date from the change feed.

A feed changes few nights, but a recomputed report reads all of them.  Here the reports are made of the sums
of the books (``plans.books``), and those are corrected: the old versions of the changed nights are taken
out and the new ones put in.  Of the stored nights only those that the feed names are read; stay years
without a change keep their files; reports whose sums did not change keep their tables.

A release of the store holds everything that belongs together: the nights, what was removed, the sums and the
reports.  It is published last, so a run that stops halfway leaves the release before, from which the next run
starts again.  Taking in a feed twice, in parts or in any order gives the same tables: of all versions of a
night the latest change wins, and removed nights are remembered with their time.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.operators.merge import BASE_OP, DELETE_OP, latest_versions
from staylens.operators.otb import NIGHT_KEY, clustered_nights, enrich
from staylens.params import ReportParams, as_params
from staylens.plans import books
from staylens.refresh import REPORT_PARTS, REPORTS, draft_report
from staylens.session import checkpoint_dir
from staylens.sinks.publish import Draft, Release, TableStore
from staylens.sources.tables import ROOM_NIGHT_COLUMNS, HotelTables, read_declared

#: The last day of the change feed.
CHANGES_AS_OF = "2026-06-22"
#: DOUBLEs nearer than this are the same figure.
SAME_FIGURE = 0.005
STATUS = "report string, rows bigint, new_rows bigint, gone_rows bigint"


def _sums(nights: DataFrame, rates: tuple[DataFrame, int], p: ReportParams) -> DataFrame:
    return books.book_sums(enrich(nights.where("status = 1"), *rates, p, keep_sale_time=True), p)


def _rate_state(rates: DataFrame) -> str:
    """Changes when any rate does; revenue already summed is then out of date."""
    return str(rates.agg(F.sum(F.xxhash64("rate_date", "rate").cast("decimal(38,0)"))).first()[0])


def _draft_reports(spark, data_dir, p: ReportParams, sums: DataFrame, store: TableStore, parts: list[str]) -> dict[str, list[Draft]]:
    """Reports made of the given parts, with the document that belongs to one."""
    jobs = [(name, job) for name, job, _ in REPORTS if REPORT_PARTS[name] in parts]
    with ThreadPoolExecutor(max_workers=4) as pool:
        drafts = pool.map(lambda x: draft_report(spark, data_dir, p.as_of, sums, store, *x), jobs)
        return dict(zip([name for name, _ in jobs], drafts))


def publish_books(spark: SparkSession, data_dir: str, store: TableStore, as_of=None) -> Release:
    """Publish the nights, their sums and all reports for an as-of date.

    A store that already holds nights keeps them, with all changes taken in; another one starts from the extract.
    """
    p, t = as_params(as_of), HotelTables(spark, data_dir)
    release, rates, drafts = store.release(), t.rates(p.currency_id), []
    if release and "nights" in release.tables:
        nights = release.read("nights")
    else:
        drafts.append(store.draft("nights", clustered_nights(t.room_nights.select(*ROOM_NIGHT_COLUMNS)), partition_by=["stay_year"]))
        drafts.append(store.draft("removed_nights", t.room_nights.select(*NIGHT_KEY, "updated_at").limit(0)))
        nights = store.read_draft(drafts[0])
    drafts.append(store.draft("book_sums", _sums(nights, rates, p)))
    reports = _draft_reports(spark, data_dir, p, store.read_draft(drafts[-1]), store, books.PARTS)
    return store.publish_release([*drafts, *sum(reports.values(), [])], {"as_of": str(p.as_of), "rates": _rate_state(rates[0])})


def latest_of_changed(release: Release, feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Stored versions of the nights that a feed names, and their latest versions with it; those that are
    removed have the op ``D``."""
    first, last = feed.agg(F.min("stay_date"), F.max("stay_date")).first()
    if first is None:
        return release.read("nights").limit(0), latest_versions(feed.select(*ROOM_NIGHT_COLUMNS, "op"))
    keys = feed.select(*NIGHT_KEY).distinct()
    nights = release.read("nights").where(F.col("stay_year").between(first.year, last.year) & F.col("stay_date").between(first, last))
    old = nights.join(keys, NIGHT_KEY, "left_semi").select(*ROOM_NIGHT_COLUMNS)
    removed = release.read("removed_nights").join(keys, NIGHT_KEY, "left_semi").withColumn("op", F.lit(DELETE_OP))
    versions = old.withColumn("op", F.lit(BASE_OP)).unionByName(feed.select(*ROOM_NIGHT_COLUMNS, "op")).unionByName(removed, allowMissingColumns=True)
    return old, latest_versions(versions)


def _draft_nights(store: TableStore, release: Release, old: DataFrame, latest: DataFrame) -> tuple[list[Draft], list[str]]:
    """The nights of stay years with changes and the removed nights, and the years that stay as they are."""
    before = old.select(*NIGHT_KEY, F.col("updated_at").alias("was"))
    stays = F.col("op") != DELETE_OP
    changed = latest.join(before, NIGHT_KEY, "left").where((stays != F.col("was").isNotNull()) | (stays & (F.col("updated_at") != F.col("was"))))
    years = [r[0] for r in changed.select(F.year("stay_date")).distinct().collect()]  # as many as the table has stay years
    nights = release.read("nights").where(F.col("stay_year").isin(years)).select(*ROOM_NIGHT_COLUMNS)
    others = nights.join(latest.select(*NIGHT_KEY), NIGHT_KEY, "left_anti")
    new = latest.where(stays & F.year("stay_date").isin(years)).select(*ROOM_NIGHT_COLUMNS)
    removed = release.read("removed_nights").join(latest.select(*NIGHT_KEY), NIGHT_KEY, "left_anti")
    removed = removed.unionByName(latest.where(~stays).select(*NIGHT_KEY, "updated_at"))
    drafts = [store.draft("nights", clustered_nights(others.unionByName(new), already_distinct=True), partition_by=["stay_year"]), store.draft("removed_nights", removed)]
    return drafts, [y for y in release.tables["nights"]["paths"] if int(y) not in years]


def same_rows(a: DataFrame, b: DataFrame) -> int:
    """Rows that two versions of a report share; DOUBLEs count as equal within ``SAME_FIGURE``."""
    doubles = [f.name for f in a.schema.fields if f.dataType.typeName() == "double"]
    others = [c for c in a.columns if c not in doubles]
    b = b.toDF(*[f"{c}_b" for c in b.columns])
    same = F.lit(True)
    for c in others:
        same = same & F.col(c).eqNullSafe(F.col(f"{c}_b"))
    for c in doubles:
        near = F.abs(F.col(c) - F.col(f"{c}_b")) < SAME_FIGURE
        same = same & (F.coalesce(near, F.lit(False)) | (F.col(c).isNull() & F.col(f"{c}_b").isNull()))
    return a.join(b, same).count()


def take_in(spark: SparkSession, data_dir: str, store: TableStore, feed: DataFrame, as_of=CHANGES_AS_OF) -> DataFrame:
    """Bring the reports of the store up to date with a feed; returns each report's rows, and how many of
    them are new or gone."""
    p, rates = as_params(as_of), HotelTables(spark, data_dir).rates(as_params(as_of).currency_id)
    release = store.release()
    if not release or release.notes.get("as_of") != str(p.as_of) or release.notes.get("rates") != _rate_state(rates[0]):
        release = publish_books(spark, data_dir, store, p.as_of)
    old, latest = (df.persist() for df in latest_of_changed(release, feed))
    try:
        gone, new = _sums(old, rates, p), _sums(latest.where(F.col("op") != DELETE_OP), rates, p)
        change = books.change(gone, new).persist()
        parts = [r[0] for r in change.select("part").distinct().collect()]  # at most PARTS
        drafts, kept = _draft_nights(store, release, old, latest)
        sums = store.draft("book_sums", books.corrected(release.read("book_sums"), change))
        reports = _draft_reports(spark, data_dir, p, store.read_draft(sums), store, parts)
        status = []
        for name, _, _ in REPORTS:
            before = release.read(name)
            rows = before.count()
            if name not in reports:
                status.append((name, rows, 0, 0))
                continue
            draft = reports[name][0]
            same = same_rows(store.read_draft(draft), before)
            status.append((name, draft.rows, draft.rows - same, rows - same))
        store.publish_release([*drafts, sums, *sum(reports.values(), [])], kept={"nights": kept})
        change.unpersist()
    finally:
        old.unpersist()
        latest.unpersist()
    return spark.createDataFrame(status, STATUS)


def refresh_from_changes(spark: SparkSession, data_dir: str, as_of=CHANGES_AS_OF, store: TableStore | None = None) -> DataFrame:
    """Bring all published reports up to date from the change feed, reading only the nights it names.

    Without a store the reports are first published as of the extract, in a folder of their own."""
    store = store or TableStore(spark, f"{checkpoint_dir(spark).rstrip('/')}/staylens-books-{uuid.uuid4().hex}")
    return take_in(spark, data_dir, store, read_declared(spark, data_dir, "room_night_changes"), as_of)
