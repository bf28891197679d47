"""Calendar period reports over the clean bars and over the stored table."""

from pyspark.sql import DataFrame, SparkSession

from barflow.operators import periods
from barflow.plans.bars import clean_bars
from barflow.sources.tables import read_table, stock_as_bars


def bar_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year, quarter, month and Sunday week of every date that has a clean bar."""
    return periods.bar_calendar(clean_bars(spark, tables_dir))


def avg_yearly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of each measure per calendar year, over all clean bars."""
    return periods.avg_level(clean_bars(spark, tables_dir), "YEARLY")


def avg_quarterly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of each measure per year and quarter, over all clean bars."""
    return periods.avg_level(clean_bars(spark, tables_dir), "QUARTERLY")


def avg_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of each measure per year, quarter and month, over all clean bars."""
    return periods.avg_level(clean_bars(spark, tables_dir), "MONTHLY")


def avg_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of each measure per year, quarter, month and Sunday week (a week split by a month end gives two rows)."""
    return periods.avg_level(clean_bars(spark, tables_dir), "WEEKLY")


def avg_grouping_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four levels in one labelled report (one scan, no grand total)."""
    return periods.avg_grouping_sets(clean_bars(spark, tables_dir))


def avg_union_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four level reports stacked, missing period keys NULL."""
    return periods.avg_union_all(clean_bars(spark, tables_dir))


def period_report_by_symbol(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labelled report computed separately for every symbol."""
    return periods.avg_grouping_sets(clean_bars(spark, tables_dir), by=["StockName"])


def stock_period_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labelled report over the stored rows as they are: no cleaning."""
    stored = stock_as_bars(read_table(spark, tables_dir, "stock")).drop("id")
    return periods.avg_grouping_sets(stored)


def stock_period_report_by_symbol(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labelled report over the stored rows, one set of levels per symbol."""
    stored = stock_as_bars(read_table(spark, tables_dir, "stock")).drop("id")
    return periods.avg_grouping_sets(stored, by=["StockName"])


# Equivalent SQL (DuckDB dialect); ``%U`` is the Sunday week.

def _mean_sql(m: str) -> str:
    return f'avg("{m}") AS avg_{m}'


_MEANS_SQL = ",\n  ".join(_mean_sql(m) for m in ("Open", "High", "Low", "Close", "AdjClose", "Volume"))

_CALENDAR_SQL = (
    "CAST(year(Date) AS INTEGER) AS Year, CAST(quarter(Date) AS INTEGER) AS Quarter, "
    "CAST(month(Date) AS INTEGER) AS Month, CAST(strftime(Date, '%U') AS INTEGER) AS Week"
)


def _clean_sql() -> str:
    from barflow.plans.bars import CLEAN_BARS_SQL

    return CLEAN_BARS_SQL


def level_sql(keys: tuple[str, ...], source_sql: str | None = None) -> str:
    src = source_sql or _clean_sql()
    k = ", ".join(keys)
    return f"SELECT {k},\n  {_MEANS_SQL}\nFROM (SELECT *, {_CALENDAR_SQL} FROM ({src}) AS b) AS c GROUP BY {k}"


def grouping_sets_sql(source_sql: str | None = None, by: tuple[str, ...] = ()) -> str:
    src = source_sql or _clean_sql()
    pre = "".join(f"{b}, " for b in by)
    sets = ", ".join(f"({pre}{', '.join(keys)})" for keys in periods.LEVELS.values())
    label = (
        "CASE WHEN grouping(Quarter) = 1 THEN 'YEARLY' WHEN grouping(Month) = 1 THEN 'QUARTERLY' "
        "WHEN grouping(Week) = 1 THEN 'MONTHLY' ELSE 'WEEKLY' END AS Averages"
    )
    return (
        f"SELECT {pre}{label}, Year, Quarter, Month, Week,\n  {_MEANS_SQL}\n"
        f"FROM (SELECT *, {_CALENDAR_SQL} FROM ({src}) AS b) AS c GROUP BY GROUPING SETS ({sets})"
    )


BAR_CALENDAR_SQL = f"SELECT DISTINCT Date, {_CALENDAR_SQL} FROM ({_clean_sql()}) AS b"
AVG_YEARLY_SQL = level_sql(("Year",))
AVG_QUARTERLY_SQL = level_sql(("Year", "Quarter"))
AVG_MONTHLY_SQL = level_sql(("Year", "Quarter", "Month"))
AVG_WEEKLY_SQL = level_sql(("Year", "Quarter", "Month", "Week"))
AVG_GROUPING_SETS_SQL = grouping_sets_sql()
AVG_UNION_ALL_SQL = (
    "SELECT Year, Quarter, Month, Week, avg_Open, avg_High, avg_Low, avg_Close, avg_AdjClose, avg_Volume "
    f"FROM ({AVG_GROUPING_SETS_SQL}) AS g"
)
PERIOD_REPORT_BY_SYMBOL_SQL = grouping_sets_sql(by=("StockName",))
_STOCK_BARS_SQL = (
    "SELECT StockName, Date, Open_rate AS Open, High_rate AS High, Low_rate AS Low, Close_rate AS Close, "
    "AdjClose_rate AS AdjClose, Volume FROM stock"
)
STOCK_PERIOD_REPORT_SQL = grouping_sets_sql(_STOCK_BARS_SQL)
STOCK_PERIOD_REPORT_BY_SYMBOL_SQL = grouping_sets_sql(_STOCK_BARS_SQL, by=("StockName",))
