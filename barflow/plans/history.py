"""Jobs that account for bars and files over time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.operators import clean
from barflow.operators import history as ops
from barflow.plans.bars import BAR_CAST_SELECT_SQL, BARS_REJECTED_SQL, CLEAN_BARS_SQL, bars_rejected, clean_bars
from barflow.plans.notifications import CSV_KEY_FILTER_SQL, bucket_events
from barflow.plans.stock import stored_history
from barflow.schemas import BAR_COLUMNS
from barflow.session import new_work_dir
from barflow.sources.tables import quote_rows, read_table


def bar_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every value of every daily bar with the time span in which it was current."""
    typed = clean.bars_cast(quote_rows(spark, tables_dir), keep=("file_key", "file_time", "line_no"))
    return ops.bar_versions(clean.bars_drop_missing(typed))


def trading_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trading days missing inside each symbol's history, and how many of them a damaged line explains."""
    typed = clean.bars_cast(quote_rows(spark, tables_dir))
    rejected = typed.where(~clean.is_complete() & F.col("StockName").isNotNull() & F.col("Date").isNotNull())
    return ops.trading_gaps(clean_bars(spark, tables_dir), rejected)


def csv_file_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every CSV file from its announcement to its lines: which wait, were missed, read twice or hold bad lines."""
    return ops.csv_file_ledger(
        ops.file_announcements(bucket_events(spark, tables_dir)), read_table(spark, tables_dir, "loaded_files"),
        quote_rows(spark, tables_dir), bars_rejected(spark, tables_dir))


def name_unnamed_files(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """(bars of CSV files without a StockName column, under the symbol their prices tell; files left unnamed)."""
    typed = clean.bars_cast(quote_rows(spark, tables_dir), keep=("file_key",))
    known = clean_bars(spark, tables_dir).unionByName(
        stored_history(read_table(spark, tables_dir, "stock")).select(*BAR_COLUMNS))
    return ops.name_files(typed, known)


def unnamed_file_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recovered bars of CSV files without a StockName column; files that stay unnamed are listed in a table.

    The list, for someone to name by hand, is the newest ``unnamed-files`` table below
    the session's shared folder.
    """
    bars, unnamed = name_unnamed_files(spark, tables_dir)
    unnamed.write.parquet(new_work_dir(spark, "unnamed-files"))
    return bars


# Equivalent SQL (DuckDB dialect).

_COMPLETE = " AND ".join([f"{c} IS NOT NULL" for c in BAR_COLUMNS if c != "StockName"]
                         + [f"NOT isnan({c})" for c in ("Open", "High", "Low", "Close", "AdjClose")])
_LINES = f"SELECT file_key, file_time, line_no, {BAR_CAST_SELECT_SQL} FROM quote_rows"
_VALUES = "Open, High, Low, Close, AdjClose, Volume"

BAR_VERSIONS_SQL = f"""WITH landed AS (
  SELECT * FROM ({_LINES}) AS l WHERE StockName IS NOT NULL AND {_COMPLETE}
  QUALIFY row_number() OVER (PARTITION BY StockName, Date, file_time ORDER BY file_key DESC, line_no DESC) = 1),
changed AS (
  SELECT * FROM landed QUALIFY coalesce(({_VALUES.replace(",", " ||'/'||")}) <> lag({_VALUES.replace(",", " ||'/'||")})
    OVER (PARTITION BY StockName, Date ORDER BY file_time), true))
SELECT StockName, Date, {_VALUES}, file_time AS valid_from,
  lead(file_time) OVER (PARTITION BY StockName, Date ORDER BY file_time) AS valid_to FROM changed"""

TRADING_GAPS_SQL = f"""WITH own AS (SELECT DISTINCT StockName, Date FROM ({CLEAN_BARS_SQL}) AS b),
days AS (SELECT Date, row_number() OVER (ORDER BY Date) AS k FROM (SELECT DISTINCT Date FROM own) AS d),
bad AS (SELECT DISTINCT l.StockName, l.Date FROM ({_LINES}) AS l WHERE NOT coalesce({_COMPLETE}, false)),
missing AS (
  SELECT s.StockName, d.Date, d.k - row_number() OVER (PARTITION BY s.StockName ORDER BY d.Date) AS run
  FROM (SELECT StockName, min(Date) AS a, max(Date) AS z FROM own GROUP BY StockName) AS s
  JOIN days AS d ON d.Date BETWEEN s.a AND s.z ANTI JOIN own AS o ON o.StockName = s.StockName AND o.Date = d.Date)
SELECT m.StockName, min(m.Date) AS first_missing, max(m.Date) AS last_missing, count(*) AS missing_days,
  count(b.Date) AS rejected_days
FROM missing AS m LEFT JOIN bad AS b ON b.StockName = m.StockName AND b.Date = m.Date GROUP BY m.StockName, m.run"""

CSV_FILE_LEDGER_SQL = f"""WITH announced AS (
  SELECT c.key AS file_key, min(e.sent_at) AS notified_at FROM ({CSV_KEY_FILTER_SQL}) AS c
  JOIN bucket_events AS e ON e.message_id = c.message_id AND e.receive_count = c.receive_count GROUP BY c.key),
loads AS (SELECT file_key, min(loaded_at) AS loaded_at, count(DISTINCT batch_id) AS loads FROM loaded_files GROUP BY file_key),
content AS (SELECT file_key, count(DISTINCT line_no) AS data_lines FROM quote_rows GROUP BY file_key),
bad AS (SELECT file_key, count(DISTINCT line_no) AS bad_lines FROM ({BARS_REJECTED_SQL}) AS r GROUP BY file_key)
SELECT file_key, notified_at, loaded_at, coalesce(loads, 0) AS loads, data_lines,
  CASE WHEN data_lines IS NOT NULL THEN coalesce(bad_lines, 0) END AS bad_lines
FROM announced FULL JOIN loads USING (file_key) FULL JOIN content USING (file_key) LEFT JOIN bad USING (file_key)
WHERE ends_with(lower(file_key), '.csv')"""

UNNAMED_FILE_BARS_SQL = f"""WITH bars AS (
  SELECT DISTINCT file_key, Date, {_VALUES} FROM ({_LINES}) AS l WHERE {_COMPLETE}
  AND file_key IN (SELECT file_key FROM quote_rows GROUP BY file_key HAVING count(StockName) = 0)),
stored AS (SELECT StockName, Date, Open_rate AS Open, High_rate AS High, Low_rate AS Low, Close_rate AS Close,
  AdjClose_rate AS AdjClose, Volume FROM stock),
known AS (SELECT StockName, Date, {_VALUES} FROM ({CLEAN_BARS_SQL}) AS c
  UNION SELECT StockName, Date, {_VALUES} FROM stored WHERE StockName IS NOT NULL AND {_COMPLETE}),
votes AS (SELECT file_key, StockName, count(*) AS n FROM bars JOIN known USING (Date, {_VALUES}) GROUP BY file_key, StockName),
best AS (SELECT * FROM votes QUALIFY n = max(n) OVER (PARTITION BY file_key)),
named AS (SELECT file_key, min(StockName) AS StockName FROM best GROUP BY file_key HAVING count(*) = 1)
SELECT file_key, StockName, Date, {_VALUES} FROM bars JOIN named USING (file_key)"""
