"""Stored tables: idempotent appends (Parquet and JDBC), row ids, merges."""

import datetime as dt

from pyspark.sql import functions as F
from barflow.schemas import BAR_SCHEMA
from barflow.session import new_work_dir
from barflow.sources.stored import append_batch_jdbc, append_batch_parquet, read_batches


def _bars(spark, rows):
    return spark.createDataFrame(rows, BAR_SCHEMA)


def _sample(spark):
    d = dt.date(2021, 1, 4)
    return _bars(spark, [
        ("B", d, 1.0, 1.0, 1.0, 1.0, 1.0, 10),
        ("A", d + dt.timedelta(days=1), 2.0, 2.0, 2.0, 2.0, 2.0, 20),
        ("A", d, 3.0, 3.0, 3.0, 3.0, 3.0, 30),
        ("A", d, 3.0, 3.0, 3.0, 4.0, 3.0, 30),
    ])


def test_parquet_batch_replay_adds_nothing(spark):
    path = new_work_dir(spark, "test-append")
    rows = _sample(spark)
    append_batch_parquet(rows, path, 1)
    append_batch_parquet(rows, path, 1)
    out = read_batches(spark, path)
    assert out.count() == 4 and out.select("batch_id").distinct().collect()[0][0] == 1


def test_jdbc_batch_replay_adds_nothing(spark):
    url = "jdbc:derby:memory:barflow_test;create=true"
    opts = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    rows = _sample(spark)
    key = ["StockName", "Date", "Open", "High", "Low", "Close", "AdjClose", "Volume"]
    append_batch_jdbc(rows, url, "rolling_20", 1, key, opts)
    append_batch_jdbc(rows, url, "rolling_20", 1, key, opts)
    stored = spark.read.format("jdbc").options(url=url, dbtable="rolling_20", **opts).load()
    assert stored.count() == 4
    assert stored.where(F.col("StockName") == "A").count() == 3
