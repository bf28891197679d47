"""Topic messages: encoding round trip, decoding, rejects and lateness."""

import datetime as dt
import json

from pyspark.sql import functions as F

from barflow.functions.json_codec import text_with_numbers
from barflow.operators import messages
from barflow.schemas import TEXT_FIELDS, TOPIC_SCHEMA


def _topic(spark, values):
    t0 = dt.datetime(2021, 1, 4, 20, 0)
    rows = [
        (None, None if v is None else v.encode(), "price_bars", 0, i, t0 + dt.timedelta(minutes=i), 0)
        for i, v in enumerate(values)
    ]
    return spark.createDataFrame(rows, TOPIC_SCHEMA)


def test_rows_to_json_round_trip(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/quote_rows.parquet").select(*TEXT_FIELDS)
    msgs = messages.rows_to_json(raw).withColumn("topic", F.lit("t")).withColumn("partition", F.lit(0)) \
        .withColumn("offset", F.monotonically_increasing_id()).withColumn("timestamp", F.current_timestamp())
    back = messages.json_to_bars(msgs).select(*TEXT_FIELDS)
    assert raw.exceptAll(back).count() == 0 and back.exceptAll(raw).count() == 0
    keys = {bytes(r["key"]).decode() if r["key"] is not None else None for r in messages.rows_to_json(raw).collect()}
    assert keys == {r["StockName"] for r in raw.select("StockName").distinct().collect()}


def test_decode_spellings(spark):
    # Made-up message values: quoted and bare numbers, the spelled-out name, junk.
    values = [
        json.dumps({"Date": "2021-01-04", "StockName": "A", "Open": 1.5, "High": "2", "Low": "1", "Close": "1.5",
                    "Adj Close": "1.4", "Volume": 100, "Source": "feed-b"}),
        json.dumps({"Date": "2021-01-04", "StockName": "A", "AdjClose": None, "Adj Close": "9"}),
        '{"Date": "2021-01-04", "StockName": "A", "Open": "1.5"',
        "heartbeat",
        None,
    ]
    out = messages.json_to_bars(_topic(spark, values)).orderBy("offset").collect()
    assert (out[0]["Open"], out[0]["AdjClose"], out[0]["Volume"]) == ("1.5", "1.4", "100")
    assert out[1]["AdjClose"] is None
    assert all(out[i]["Date"] is None for i in (2, 3, 4))
    reasons = {r["offset"]: r["reason"] for r in messages.message_rejects(_topic(spark, values)).collect()}
    assert reasons == {1: "Open", 2: "not_json", 3: "not_json", 4: "not_json"}


def test_only_texts_with_bare_numbers_are_searched_for_them(spark):
    # Made-up message values: the colons of a time of day do not start a number.
    texts = ['{"Date": "2021-01-04 00:00:00", "Open": "1.50"}', '{"Date": "2021-01-04", "Open" : -1.50}']
    rows = spark.createDataFrame([(t,) for t in texts], "value string").select("value", text_with_numbers(F.col("value")).alias("n"))
    assert {r["value"]: r["n"] for r in rows.collect()} == {texts[0]: None, texts[1]: texts[1]}
    assert [r["Open"] for r in messages.json_to_bars(_topic(spark, texts)).orderBy("offset").collect()] == ["1.50", "-1.50"]
