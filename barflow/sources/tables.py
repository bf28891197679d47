"""Parquet tables kept as one folder (or file) per table name."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.schemas import STOCK_PRICE_NAMES, TEXT_FIELDS


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))


def quote_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw CSV data lines: file key, landing time, line number and eight text fields."""
    return read_table(spark, tables_dir, "quote_rows")


def raw_bar_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Only the eight text fields of the raw lines (the scan reads no other column)."""
    return quote_rows(spark, tables_dir).select(*TEXT_FIELDS)


def stock_as_bars(stock: DataFrame, symbol: str | None = None) -> DataFrame:
    """Stored price rows under the bar names: ``Open`` from ``Open_rate`` and so on.

    ``symbol`` restricts to one exact StockName; the filter reaches the scan.
    """
    out = stock.select(
        "id",
        "StockName",
        "Date",
        *[F.col(stored).alias(m) for m, stored in STOCK_PRICE_NAMES.items()],
        "Volume",
    )
    if symbol is not None:
        out = out.where(F.col("StockName") == F.lit(symbol))
    return out


def stock_table_scan(spark: SparkSession, location: str, symbol: str | None = None, fmt: str = "parquet",
                     options: dict | None = None) -> DataFrame:
    """Read the stored price table in parallel and rename it to bar names.

    ``fmt="jdbc"`` reads a database table; pass ``partitionColumn="id"``,
    ``lowerBound``, ``upperBound`` and ``numPartitions`` in ``options`` so the
    read is split into parallel range queries.  ``fmt="table"`` reads a
    catalog table named by ``location``.
    """
    if fmt == "table":
        stock = spark.table(location)
    elif fmt == "jdbc":
        stock = spark.read.format("jdbc").options(**(options or {})).load()
    else:
        stock = spark.read.format(fmt).options(**(options or {})).load(location)
    return stock_as_bars(stock, symbol)
