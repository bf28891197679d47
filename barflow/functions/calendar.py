"""Calendar keys of a trading date."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def year(d: Column) -> Column:
    return F.year(d)


def quarter(d: Column) -> Column:
    return F.quarter(d)


def month(d: Column) -> Column:
    return F.month(d)


def week_sunday(d: Column) -> Column:
    """Week 0 to 53 with weeks starting on Sunday.

    Days before the year's first Sunday are week 0, so 2021-01-01 (a Friday)
    is week 0 and 2021-01-03 (a Sunday) starts week 1.  This is not the ISO
    week that ``weekofyear`` returns.  ``dayofweek`` is 1 on Sunday.
    """
    return F.floor((F.dayofyear(d) + F.lit(7) - F.dayofweek(d)) / F.lit(7)).cast("int")


def calendar_columns(d: Column) -> list[Column]:
    """Year, Quarter, Month and Week (Sunday week) of date column ``d``."""
    return [
        year(d).alias("Year"),
        quarter(d).alias("Quarter"),
        month(d).alias("Month"),
        week_sunday(d).alias("Week"),
    ]
