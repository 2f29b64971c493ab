"""Above their size limits, dimensions are joined with shuffled joins and results do not change."""

import contextlib
import io
import os

from sqlcheck import assert_same_rows, rows_of_spark

from staylens import jobs
from staylens.operators import dims
from staylens.sources import rates


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_rate_join_falls_back_to_shuffle(spark, data_root, monkeypatch):
    d = os.path.join(data_root, "odd")
    small = rows_of_spark(jobs.monthly_otb(spark, d))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        monkeypatch.setattr(rates, "BROADCAST_MAX_ROWS", 1)
        df = jobs.monthly_otb(spark, d)
        text = plan(df)
        assert "SortMergeJoin" in text or "ShuffledHashJoin" in text
        assert_same_rows(rows_of_spark(df), small, label="shuffled rate join")
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")


def test_dictionary_join_falls_back_to_shuffle(spark, data_root, monkeypatch):
    d = os.path.join(data_root, "sf0.001")
    small = rows_of_spark(jobs.room_type_mix(spark, d))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        monkeypatch.setattr(dims, "DIMENSION_BROADCAST_MAX_ROWS", 0)
        df = jobs.room_type_mix(spark, d)
        text = plan(df)
        assert "SortMergeJoin" in text or "ShuffledHashJoin" in text
        assert_same_rows(rows_of_spark(df), small, label="shuffled dictionary join")
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
