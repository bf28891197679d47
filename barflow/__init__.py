"""barflow: daily price-bar analytics on Apache Spark.

The package turns raw price feeds (CSV files landing in a bucket, bucket
notifications, JSON messages on a topic, a stored price table) into clean
daily bars, rolling 20-, 50- and 200-bar means, calendar period reports and
per-symbol lookups.  Every operator is a plain ``DataFrame -> DataFrame``
function built from Spark SQL expressions, so batch jobs and Structured
Streaming queries share the same steps.

Layout:

* ``functions``  column expressions (casting, calendar, JSON, object keys)
* ``operators``  DataFrame transformations (cleaning, rolling means, reports)
* ``sources``    readers and writers (CSV trees, tables, topics)
* ``streaming``  Structured Streaming queries and stateful operators
* ``plans``      end-to-end jobs that read a folder of tables
"""

from barflow.schemas import BAR_COLUMNS, MEASURES, PRICE_MEASURES, WINDOWS

__all__ = ["BAR_COLUMNS", "MEASURES", "PRICE_MEASURES", "WINDOWS"]
