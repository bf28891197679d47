"""Shared steps of the corpus operators."""

import pytest
from pyspark.sql import functions as F

from barflow.llm.tables import join_spread


@pytest.mark.parametrize("how", ["inner", "left"])
def test_spread_join_equals_a_plain_join(spark, how):
    # Key 0 holds a third of the rows, and more keys than can be frequent hold two rows each.
    rows = spark.range(9000).select("id", F.when(F.col("id") % 3 == 0, 0).when(F.col("id") < 8990, F.col("id") % 3000).alias("key"))
    groups = rows.where("key is not null and key % 5 < 4").groupBy("key").agg(F.min("id").alias("first"), F.count("id").alias("n"))
    found = join_spread(rows, groups, ["key"], how)
    expected = rows.join(groups.drop("n"), "key", how)
    assert found.columns == expected.columns
    assert sorted(map(str, found.collect())) == sorted(map(str, expected.collect()))


def test_frequent_keys_are_not_shuffled(spark):
    rows = spark.range(5000).select(F.lit(7).alias("key"), "id")
    found = join_spread(rows, rows.groupBy("key").agg(F.count("id").alias("n")), ["key"])
    assert found.count() == 5000
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("strategy=broadcast") == 2
