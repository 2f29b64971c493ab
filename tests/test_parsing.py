import pytest

from staylens.functions.parsing import packed_pair

# Cell texts made up for the test, in the shapes archived documents contain, including broken ones.
CELLS = [
    ("6.3 ; 31.43", (6.3, 31.43)),
    ("6,3 ; 31,43", (6.3, 31.43)),
    ("  3.4;181.63 ", (3.4, 181.63)),
    ("5.9 ; 109.01 ; x", (5.9, 109.01)),
    ("-1.5abc ; 2", (-1.5, 2.0)),
    ("1,2,3 ; 4", (1.2, 4.0)),
    ("10.0 ; ", None),
    ("#########", None),
    ("7 ; .5", None),
    ("", None),
    (None, None),
    ("abc ; 1", None),
]


@pytest.mark.parametrize("text,expected", CELLS)
def test_packed_pair(spark, text, expected):
    df = spark.createDataFrame([(text,)], "v string")
    got = df.select(packed_pair(df["v"]).alias("p")).first()["p"]
    if expected is None:
        assert got is None
    else:
        assert got is not None
        assert (got["first"], got["second"]) == pytest.approx(expected)
