"""Means, CSV headers and JSON text on hand-written values."""

import datetime
import os
import tempfile

import pytest

from barflow.functions.json_codec import decode_fields, is_json_object
from barflow.operators.periods import avg_level
from barflow.operators.rolling import rolling_avg
from pyspark.sql import functions as F

BARS = "StockName string, Date date, Open double, High double, Low double, Close double, AdjClose double, Volume bigint"


@pytest.mark.parametrize("prices, mean", [
    ([4e-7] * 20, 4e-7), ([1.2345678e-5] * 20, 1.2345678e-5), ([1.0] * 19 + [1e13], 5e11 + 0.95), ([9e11] * 20, 9e11)])
def test_means_keep_small_and_large_prices(spark, prices, mean):
    day = datetime.date(2020, 1, 1)
    rows = [("A", day + datetime.timedelta(k), *[p] * 5, 10) for k, p in enumerate(prices)]
    bars = spark.createDataFrame(rows, BARS)
    last = rolling_avg(bars, [20]).orderBy(F.desc("Date")).first()
    assert last["Close_ma20"] == pytest.approx(mean, rel=1e-12) and last["Volume_ma20"] == 10
    assert avg_level(bars, "YEARLY").first()["avg_Close"] == pytest.approx(mean, rel=1e-12)


def test_only_one_complete_json_object_counts(spark):
    # The broken texts are made up for the test.
    texts = ['{"a":1} xyz', '{"a":1}{"b":2}', "{'a':1}", '{"a":1},{"b":2}', "[1]", "{", None, '{"a": {"b": [1]}}', "{}"]
    rows = spark.createDataFrame(list(enumerate(texts)), "k int, t string").select("k", is_json_object(F.col("t")).alias("ok"))
    assert [r["k"] for r in rows.orderBy("k").collect() if r["ok"]] == [7, 8]


def test_bare_numbers_stay_as_written(spark):
    text = '{"Date":"2020-01-01","Open": 57.230000,"High":1e3,"Low":"2.50","Adj Close":3.10,"Volume":7}'
    row = decode_fields(spark.createDataFrame([(text,)], "t string"), F.col("t"), []).first()
    assert (row["Open"], row["High"], row["Low"], row["AdjClose"], row["Volume"]) == ("57.230000", "1e3", "2.50", "3.10", "7")
