"""Jobs that change stored tables in place, and the topic's order across writes; all rows are made up."""

import datetime as dt
import os
import uuid
from barflow.operators.rolling import crossings, rolling_avg
from barflow.schemas import BAR_SCHEMA
from barflow.session import new_work_dir
from barflow.sources.stored import write_table

DAY = dt.date(2020, 1, 1)


def _history(spark, symbol, n, price=1.0):
    return spark.createDataFrame(
        [(symbol, DAY + dt.timedelta(days=i), *[price + i] * 5, i) for i in range(n)], BAR_SCHEMA)


def _name(prefix):
    return f"{prefix}_{uuid.uuid4().hex[:8]}"


def test_a_symbol_lies_in_few_files(spark):
    bars = spark.range(40_000).selectExpr("concat('S', id % 40) AS StockName", "date_add(DATE'2000-01-01', int(id / 40)) AS Date", "id")
    stored = write_table(bars.repartition(16), new_work_dir(spark, "clustered"), ["StockName", "Date"])
    files = stored.where("StockName = 'S7'").select("_metadata.file_path").distinct().count()
    assert files <= 2 < stored.select("_metadata.file_path").distinct().count()


def test_crossings_pass_over_equal_averages(spark):
    sides = [None, 0, 1, 0, 1, -1, 0, -1, 1, 1, 0, -1]
    means = spark.createDataFrame([("A", i + 1, None if s is None else 5.0 + s, 5.0) for i, s in enumerate(sides)],
                                  "StockName string, pos long, fast double, slow double")
    for block in (1, 3, 100):
        got = [(r["pos"], r["direction"]) for r in crossings(means, "fast", "slow", block=block).orderBy("pos").collect()]
        assert got == [(6, "down"), (9, "up"), (12, "down")]
