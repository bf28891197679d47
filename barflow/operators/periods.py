"""Calendar period reports: yearly, quarterly, monthly and weekly averages.

Every level averages the daily rows themselves, never the means of a finer
level.  The labelled report uses grouping sets: one scan, one expand and one
shuffle for all four levels, with no grand total.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow.functions.calendar import calendar_columns
from barflow.schemas import MEASURES

PERIOD_KEYS = ("Year", "Quarter", "Month", "Week")

# Report levels and the period keys each one groups by.
LEVELS = {
    "YEARLY": ("Year",),
    "QUARTERLY": ("Year", "Quarter"),
    "MONTHLY": ("Year", "Quarter", "Month"),
    "WEEKLY": ("Year", "Quarter", "Month", "Week"),
}


def bar_calendar(dates: DataFrame) -> DataFrame:
    """One row per distinct Date with its Year, Quarter, Month and Sunday week."""
    return dates.select("Date").distinct().select("Date", *calendar_columns(F.col("Date")))


def with_calendar(bars: DataFrame) -> DataFrame:
    return bars.select("*", *calendar_columns(F.col("Date")))


def measure_means() -> list[Column]:
    """``avg_<measure>`` for the six measures."""
    return [F.avg(m).alias(f"avg_{m}") for m in MEASURES]


def avg_level(bars: DataFrame, level: str, by: Sequence[str] = ()) -> DataFrame:
    """Averages of the six measures per group of one level (e.g. ``"MONTHLY"``)."""
    keys = [*by, *LEVELS[level]]
    return with_calendar(bars).groupBy(*keys).agg(*measure_means())


def period_label() -> Column:
    """YEARLY, QUARTERLY, MONTHLY or WEEKLY from the grouping of the period keys."""
    return (
        F.when(F.grouping("Quarter") == 1, F.lit("YEARLY"))
        .when(F.grouping("Month") == 1, F.lit("QUARTERLY"))
        .when(F.grouping("Week") == 1, F.lit("MONTHLY"))
        .otherwise(F.lit("WEEKLY"))
    )


def avg_grouping_sets(bars: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """All four levels in one labelled report (``Averages`` column), no grand total.

    The label comes from ``grouping()``, so rows with a NULL date are still
    labelled by their level.
    """
    by = list(by)
    sets = [[*by, *keys] for keys in LEVELS.values()]
    out = with_calendar(bars).groupingSets(sets, *by, *PERIOD_KEYS).agg(period_label().alias("Averages"), *measure_means())
    return out.select(*by, "Averages", *PERIOD_KEYS, *[f"avg_{m}" for m in MEASURES])


def _finest_sums(bars: DataFrame, by: Sequence[str]) -> DataFrame:
    """Sums and counts per (by, Year, Quarter, Month, Week): one scan, one shuffle."""
    aggs = []
    for m in MEASURES:
        aggs += [F.sum(F.col(m).cast("double")).alias(f"_s_{m}"), F.count(m).alias(f"_c_{m}")]
    return with_calendar(bars).groupBy(*by, *PERIOD_KEYS).agg(*aggs)


def avg_union_all(bars: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The four level reports stacked, period keys a level lacks set to typed NULL.

    The bars are summed once at the finest level (a week within a month);
    each level then adds up those sums, so every mean is still taken
    over the daily rows themselves and the four reports share one scan.
    """
    by = list(by)
    finest = _finest_sums(bars, by)
    parts = []
    for level, keys in LEVELS.items():
        part = finest.groupBy(*by, *keys).agg(
            *[
                F.try_divide(F.sum(f"_s_{m}"), F.sum(f"_c_{m}")).alias(f"avg_{m}")
                for m in MEASURES
            ]
        )
        for k in PERIOD_KEYS:
            if k not in keys:
                part = part.withColumn(k, F.lit(None).cast("int"))
        parts.append(part.select(*by, *PERIOD_KEYS, *[f"avg_{m}" for m in MEASURES]))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
