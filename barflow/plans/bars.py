"""Jobs that type and clean the raw CSV lines of ``quote_rows``."""

from pyspark.sql import DataFrame, SparkSession

from barflow.operators import clean
from barflow.sources.tables import quote_rows, raw_bar_text


def bars_cast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw line typed as a bar (repeats kept)."""
    return clean.bars_cast(raw_bar_text(spark, tables_dir))


def bars_drop_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed lines that are complete (no NULL, no NaN price)."""
    return clean.bars_drop_missing(clean.bars_cast(raw_bar_text(spark, tables_dir)))


def bars_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct typed lines, incomplete ones included."""
    return clean.bars_distinct(clean.bars_cast(raw_bar_text(spark, tables_dir)))


def clean_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean bars of ``quote_rows``: distinct, complete, typed."""
    return clean.bars_clean(raw_bar_text(spark, tables_dir))


def bars_rejected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines that cleaning drops, with the first unusable field."""
    return clean.bars_rejected(quote_rows(spark, tables_dir))


# Equivalent SQL (DuckDB dialect) for the bar cast and cleaning, used by the
# tests to check the Spark jobs.  The views are named after the tables.

_SQL_NUMBER = "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"


def _sql_price(c: str) -> str:
    t = f"regexp_replace(\"{c}\", '^\\s+|\\s+$', '', 'g')"
    return (
        f"CASE WHEN {t} = 'NaN' THEN CAST('NaN' AS DOUBLE) "
        f"WHEN regexp_full_match({t}, '{_SQL_NUMBER}') THEN TRY_CAST({t} AS DOUBLE) END AS \"{c}\""
    )


_SQL_VOLUME_TEXT = "regexp_replace(Volume, '^\\s+|\\s+$', '', 'g')"

BAR_CAST_SELECT_SQL = f"""StockName,
  CASE WHEN regexp_full_match(Date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([ T][0-9]{{2}}:[0-9]{{2}}(:[0-9]{{2}}([.][0-9]*)?)?)?')
       THEN TRY_CAST(substr(Date, 1, 10) AS DATE) END AS Date,
  {_sql_price("Open")},
  {_sql_price("High")},
  {_sql_price("Low")},
  {_sql_price("Close")},
  {_sql_price("AdjClose")},
  CASE WHEN regexp_full_match({_SQL_VOLUME_TEXT}, '[+-]?[0-9]+([.]0*)?')
       THEN TRY_CAST(regexp_extract({_SQL_VOLUME_TEXT}, '^([+-]?[0-9]+)', 1) AS BIGINT) END AS Volume"""

BARS_CAST_SQL = f"SELECT {BAR_CAST_SELECT_SQL} FROM quote_rows"

_SQL_COMPLETE = " AND ".join(
    ["StockName IS NOT NULL", "Date IS NOT NULL", "Volume IS NOT NULL"]
    + [f"\"{m}\" IS NOT NULL AND NOT isnan(\"{m}\")" for m in ("Open", "High", "Low", "Close", "AdjClose")]
)

BARS_DROP_MISSING_SQL = f"SELECT * FROM ({BARS_CAST_SQL}) AS t WHERE {_SQL_COMPLETE}"

BARS_DISTINCT_SQL = f"SELECT DISTINCT * FROM ({BARS_CAST_SQL}) AS t"

CLEAN_BARS_SQL = f"SELECT DISTINCT * FROM ({BARS_DROP_MISSING_SQL}) AS t"

BARS_REJECTED_SQL = f"""SELECT DISTINCT file_key, line_no,
  CASE WHEN Date IS NULL THEN 'Date' WHEN StockName IS NULL THEN 'StockName'
       WHEN Open IS NULL OR isnan(Open) THEN 'Open' WHEN High IS NULL OR isnan(High) THEN 'High'
       WHEN Low IS NULL OR isnan(Low) THEN 'Low' WHEN Close IS NULL OR isnan(Close) THEN 'Close'
       WHEN AdjClose IS NULL OR isnan(AdjClose) THEN 'AdjClose' WHEN Volume IS NULL THEN 'Volume' END AS reason
FROM (SELECT file_key, line_no, {BAR_CAST_SELECT_SQL} FROM quote_rows) AS t
WHERE NOT ({_SQL_COMPLETE})"""
