"""Reports corrected from the change feed against reports recomputed from the merged nights."""

import os
import re
from datetime import date

import pytest
from sqlcheck import rows_of_spark

from staylens import corrections
from staylens.operators.otb import otb_fact
from staylens.params import as_params
from staylens.plans import books
from staylens.sources.tables import read_table

AS_OF = corrections.CHANGES_AS_OF


@pytest.fixture(scope="module")
def feed(spark, small_dir):
    return read_table(spark, small_dir, "room_night_changes")


def test_sums_do_not_depend_on_partitions(spark, small_dir):
    p = as_params(None)
    facts = otb_fact(read_table(spark, small_dir, "room_nights"), read_table(spark, small_dir, "exchange_rates"), p, keep_sale_time=True)
    one, many = (rows_of_spark(books.book_sums(facts.repartition(n), p)) for n in (1, 7))
    assert sorted(map(repr, one)) == sorted(map(repr, many))
