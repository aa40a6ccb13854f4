"""Token and number rules on made-up delivered lines, including the awkward ones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orrery.functions import parsing as P
from orrery.sources import tables as TB

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)
T1 = dt.datetime(2026, 3, 2, 12, 0, 0)


def lines(spark, rows):
    return spark.createDataFrame(rows, TB.POINT_LINES)


@pytest.mark.parametrize("token,expected", [
    ("1", 1.0), ("+4.25", 4.25), ("-0.5", -0.5), (".5", 0.5), ("5.", 5.0), ("1e3", 1000.0),
    ("1E-2", 0.01), ("1000.5", 1000.5),
    ("nan", None), ("inf", None), ("1e999", None), ("1_0", None), ("1d", None), ("1f", None),
    ("0x1p3", None), ("−1", None), ("１", None), ("", None), ("abc", None), ("1.2.3", None),
])
def test_token_to_double(spark, token, expected):
    got = spark.createDataFrame([(token,)], "t string").select(P.token_to_double(F.col("t"))).first()[0]
    assert got == expected


def test_tokens_commas_and_whitespace(spark):
    df = spark.createDataFrame([
        ("1,000.5, 2,",), ("1,2,3",), ("1 , 2",), ("",), ("  \t ",), ("a b c",), ("1\r",),
    ], "value string")
    got = df.select(P.tokenize(F.col("value")).alias("t"),
                    P.strip_commas(P.tokenize(F.col("value"))).alias("s"),
                    P.remove_commas(P.tokenize(F.col("value"))).alias("r")).collect()
    assert [r["t"] for r in got] == [["1,000.5,", "2,"], ["1,2,3"], ["1", ",", "2"], [], [],
                                     ["a b", "c"], ["1"]]
    assert got[0]["s"] == ["1,000.5", "2"]
    assert got[2]["s"] == ["1", "", "2"]
    assert got[0]["r"] == ["1000.5", "2"]
    assert got[1]["r"] == ["123"]
