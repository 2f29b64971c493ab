"""Length of stay and revenue per night of stay, and the pivot documents that publish them.

``alos_adb_by_month`` is the long (market, year, month) form; the wide form pivots 24 named
month columns; the published document is that wide table as one JSON array.  Archived
documents are parsed back with ``functions.parsing`` - one ``posexplode`` of the array and
one ``explode`` of each market object, all map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType

from staylens.functions.columns import clamp01, pct_change, round_half_away, safe_div
from staylens.functions.parsing import packed_pair
from staylens.operators.otb import OTB_FACT_SQL, count_nights, sum_of
from staylens.params import ReportParams

# Upper-case English month abbreviations used in document keys such as "JAN_25".
MONTH_KEYS = ["JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP", "OCT", "NOV", "DEC"]


def alos_adb_by_month(otb: DataFrame) -> DataFrame:
    """``otb``: on-the-books rows of Y0 and Y1 with positive length of stay."""
    nights = F.col("nights") if "nights" in otb.columns else F.lit(1)
    los = F.sum(F.col("los") * nights).cast("double")
    return otb.groupBy("market", "stay_year", "stay_month").agg(
        round_half_away(los / count_nights(otb), 1).alias("alos"),
        round_half_away(safe_div(sum_of("revenue"), los), 2).alias("adb"),
    )


def month_columns(p: ReportParams) -> list[tuple[int, int, str]]:
    """(year, month, suffix) of the 24 months of Y1 and Y0, e.g. (2025, 1, 'jan_25')."""
    out = []
    for y in (p.year(1), p.year(0)):
        for m in range(1, 13):
            out.append((y, m, f"{MONTH_KEYS[m - 1].lower()}_{y % 100:02d}"))
    return out


def alos_adb_wide(long: DataFrame, p: ReportParams) -> DataFrame:
    """One row per market, an (alos, adb) column pair per month of Y1 and Y0."""
    cols = month_columns(p)
    keyed = long.withColumn("ym", F.col("stay_year") * 100 + F.col("stay_month"))
    wide = keyed.groupBy("market").pivot("ym", [y * 100 + m for y, m, _ in cols]).agg(
        F.first("alos").alias("alos"), F.first("adb").alias("adb")
    )
    out = ["market"]
    for y, m, suffix in cols:
        out += [F.col(f"{y * 100 + m}_alos").alias(f"alos_{suffix}"), F.col(f"{y * 100 + m}_adb").alias(f"adb_{suffix}")]
    return wide.select(*out)


def wide_to_long(wide: DataFrame, p: ReportParams) -> DataFrame:
    """Inverse of the pivot: one row per (market, year, month) that has a value."""
    entries = [
        F.struct(F.lit(y).alias("stay_year"), F.lit(m).alias("stay_month"), F.col(f"alos_{s}").alias("alos"), F.col(f"adb_{s}").alias("adb"))
        for y, m, s in month_columns(p)
    ]
    long = wide.select("market", F.inline(F.array(*entries)))
    return long.filter(F.col("alos").isNotNull() | F.col("adb").isNotNull())


def alos_adb_yoy(long: DataFrame, p: ReportParams) -> DataFrame:
    """Per (market, month) present in either year: both years side by side and their % change."""
    y0, y1 = F.col("stay_year") == F.lit(p.year(0)), F.col("stay_year") == F.lit(p.year(1))
    agg = long.filter(y0 | y1).groupBy("market", "stay_month").agg(
        F.max(F.when(y0, F.col("alos"))).alias("alos_y0"),
        F.max(F.when(y1, F.col("alos"))).alias("alos_y1"),
        F.max(F.when(y0, F.col("adb"))).alias("adb_y0"),
        F.max(F.when(y1, F.col("adb"))).alias("adb_y1"),
    )
    return agg.select(
        "market",
        "stay_month",
        "alos_y0",
        "alos_y1",
        "adb_y0",
        "adb_y1",
        pct_change(F.col("alos_y0"), F.col("alos_y1")).alias("alos_pct"),
        pct_change(F.col("adb_y0"), F.col("adb_y1")).alias("adb_pct"),
    )


def alos_intensity(yoy: DataFrame, low: float = 3.0, span: float = 9.0) -> DataFrame:
    """Colour scale (alos - low) / span clamped to [0, 1], from this year or else last year."""
    alos = F.coalesce(F.col("alos_y0"), F.col("alos_y1"))
    return yoy.select(
        "market", "stay_month", alos.alias("alos"), clamp01((alos - F.lit(low)) / F.lit(span)).alias("intensity")
    )


def unpack_alos_documents(docs: DataFrame) -> DataFrame:
    """Typed (alos, adb) rows of every readable month cell of every document."""
    arr = F.from_json(F.col("data"), ArrayType(MapType(StringType(), StringType())))
    elems = docs.select("doc_id", F.posexplode(arr).alias("position", "obj"))
    cells = elems.select(
        "doc_id",
        F.col("position").cast("int").alias("position"),
        F.col("obj").getItem("MARKET").alias("market"),
        F.explode(F.map_filter("obj", lambda k, v: k != F.lit("MARKET"))).alias("month_key", "value"),
    )
    mon = F.substring("month_key", 1, 3)
    month = F.array_position(F.array(*[F.lit(m) for m in MONTH_KEYS]), mon).cast("int")
    parsed = cells.select(
        "doc_id",
        "position",
        "market",
        "month_key",
        (F.lit(2000) + F.substring("month_key", 5, 2).cast("int")).alias("stay_year"),
        month.alias("stay_month"),
        packed_pair(F.col("value")).alias("v"),
    )
    good = parsed.filter(
        F.col("month_key").rlike(r"^[A-Z]{3}_[0-9]{2}$") & (F.col("stay_month") > 0) & F.col("v").isNotNull()
    )
    return good.select(
        "doc_id", "position", "market", "month_key", "stay_year", "stay_month",
        F.col("v.first").alias("alos"), F.col("v.second").alias("adb"),
    )


def alos_document(wide: DataFrame) -> DataFrame:
    """The wide pivot as one row holding a JSON array of one object per market.

    The array gathers one row per market into a single value, so its size is bounded by the
    number of markets (a business dimension), not by the number of nights.  NULL fields are
    written as JSON null so a NULL market survives the round trip.
    """
    return wide.agg(
        F.to_json(F.collect_list(F.struct(*wide.columns)), {"ignoreNullFields": "false"}).alias("data")
    )


def read_alos_document(doc: DataFrame, wide_schema, p: ReportParams) -> DataFrame:
    """Typed long rows (market, stay_year, stay_month, alos, adb) from a published document."""
    rows = doc.select(F.inline(F.from_json(F.col("data"), ArrayType(wide_schema))))
    return wide_to_long(rows, p)


def latest_document(docs: DataFrame) -> DataFrame:
    """The newest document (greatest published_at, then doc_id): a distributed top-1 on the
    key columns, then a semi join, so the large text column never goes through the sort."""
    newest = docs.select("doc_id", "published_at").orderBy(F.desc("published_at"), F.desc("doc_id")).limit(1)
    return docs.join(F.broadcast(newest.select("doc_id")), "doc_id", "left_semi")


_ALOS_LONG = OTB_FACT_SQL + """
, a AS (SELECT * FROM otb WHERE los > 0 AND ((stay_year = 2026 AND sale_date <= DATE '2026-06-15')
                                           OR (stay_year = 2025 AND sale_date <= DATE '2025-06-15'))),
lng AS (
  SELECT market, stay_year, stay_month,
         CAST(ROUND(CAST(AVG(los) AS DECIMAL(38,8)), 1) AS DOUBLE) AS alos,
         CAST(ROUND(CAST(SUM(revenue) / NULLIF(SUM(los), 0) AS DECIMAL(38,8)), 2) AS DOUBLE) AS adb
  FROM a GROUP BY market, stay_year, stay_month),
yy AS (
  SELECT market, stay_month,
         MAX(CASE WHEN stay_year = 2026 THEN alos END) AS alos_y0, MAX(CASE WHEN stay_year = 2025 THEN alos END) AS alos_y1,
         MAX(CASE WHEN stay_year = 2026 THEN adb END) AS adb_y0, MAX(CASE WHEN stay_year = 2025 THEN adb END) AS adb_y1
  FROM lng GROUP BY market, stay_month)
"""

ALOS_ADB_BY_MONTH_SQL = _ALOS_LONG + "SELECT market, stay_year, stay_month, alos, adb FROM lng"


def _wide_sql() -> str:
    cols = []
    for y in (2025, 2026):
        for m in range(1, 13):
            s = f"{MONTH_KEYS[m - 1].lower()}_{y % 100}"
            cols.append(f"MAX(CASE WHEN stay_year = {y} AND stay_month = {m} THEN alos END) AS alos_{s}")
            cols.append(f"MAX(CASE WHEN stay_year = {y} AND stay_month = {m} THEN adb END) AS adb_{s}")
    return _ALOS_LONG + "SELECT market, " + ", ".join(cols) + " FROM lng GROUP BY market"


ALOS_ADB_WIDE_SQL = _wide_sql()

ALOS_ADB_YOY_SQL = _ALOS_LONG + """
SELECT market, stay_month, alos_y0, alos_y1, adb_y0, adb_y1,
       (alos_y0 - alos_y1) / NULLIF(alos_y1, 0) * 100 AS alos_pct,
       (adb_y0 - adb_y1) / NULLIF(adb_y1, 0) * 100 AS adb_pct
FROM yy
"""

ALOS_INTENSITY_SQL = _ALOS_LONG + """
SELECT market, stay_month, COALESCE(alos_y0, alos_y1) AS alos,
       LEAST(GREATEST((COALESCE(alos_y0, alos_y1) - 3) / 9, 0), 1) AS intensity
FROM yy
"""

PUBLISH_ALOS_DOCUMENT_SQL = ALOS_ADB_BY_MONTH_SQL

_UNPACK = """
WITH e AS (
  SELECT d.doc_id, CAST(u.pos - 1 AS INTEGER) AS position, u.obj
  FROM alos_documents d,
       unnest(from_json(d.data, '["MAP(VARCHAR, VARCHAR)"]')) WITH ORDINALITY AS u(obj, pos)),
kv AS (SELECT doc_id, position, obj['MARKET'] AS market, unnest(map_keys(obj)) AS month_key,
              unnest(map_values(obj)) AS value FROM e),
c AS (SELECT doc_id, position, market, month_key,
             string_split_regex(regexp_replace(value, '^\\s+|\\s+$', '', 'g'), '\\s*;\\s*') AS parts
      FROM kv WHERE month_key <> 'MARKET' AND value IS NOT NULL AND regexp_matches(month_key, '^[A-Z]{3}_[0-9]{2}$')),
n AS (SELECT doc_id, position, market, month_key, len(parts) AS np,
             regexp_extract(regexp_replace(regexp_replace(parts[1], '^([^,]*),', '\\1.'), '^\\s+|\\s+$', '', 'g'), '^[+-]?[0-9]+(\\.[0-9]+)?', 0) AS a,
             regexp_extract(regexp_replace(regexp_replace(parts[2], '^([^,]*),', '\\1.'), '^\\s+|\\s+$', '', 'g'), '^[+-]?[0-9]+(\\.[0-9]+)?', 0) AS b
      FROM c),
cells AS (
  SELECT doc_id, position, market, month_key, 2000 + CAST(substr(month_key, 5, 2) AS INTEGER) AS stay_year,
         list_position(['JAN','FEB','MAR','APR','MAY','JUN','JUL','AUG','SEP','OCT','NOV','DEC'], substr(month_key, 1, 3)) AS stay_month,
         CAST(a AS DOUBLE) AS alos, CAST(b AS DOUBLE) AS adb
  FROM n WHERE np >= 2 AND a <> '' AND b <> '' AND a IS NOT NULL AND b IS NOT NULL)
"""

UNPACK_ALOS_DOCUMENTS_SQL = _UNPACK + "SELECT * FROM cells WHERE stay_month IS NOT NULL"

LATEST_ALOS_DOCUMENT_SQL = _UNPACK + """
SELECT * FROM cells WHERE stay_month IS NOT NULL AND doc_id = (
  SELECT doc_id FROM alos_documents ORDER BY published_at DESC, doc_id DESC LIMIT 1)
"""
