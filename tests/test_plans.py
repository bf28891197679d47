"""Physical plans: pushed filters, pruned scans, one scan for the labelled report, balanced windows."""

import re

from barflow.plans import reports


def _plan(spark, df):
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_labelled_report_scans_once(spark, sf001):
    plan = _plan(spark, reports.avg_grouping_sets(spark, sf001))
    assert len(re.findall(r"Scan parquet\s+\(\d+\)", plan)) == 1 and "Expand" in plan
