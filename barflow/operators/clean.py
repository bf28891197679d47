"""Typing and cleaning of raw bar rows.

Raw rows carry the eight bar fields as text.  Cleaning casts them
(:func:`bars_cast`), keeps complete bars (:func:`bars_drop_missing`) and
removes exact repeats (:func:`bars_distinct`).  Every input line ends up
either as a clean bar or, with a reason, in :func:`bars_rejected`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.functions.casting import cast_bars, first_unusable_field, is_complete
from barflow.schemas import BAR_COLUMNS


def bars_cast(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Type raw text rows as bars; one output row per input row.

    ``keep`` names extra input columns (file key, offsets) carried in front.
    """
    return cast_bars(raw, keep)


def bars_drop_missing(bars: DataFrame) -> DataFrame:
    """Keep bars whose eight columns are all present and whose prices are not NaN."""
    return bars.where(is_complete())


def bars_distinct(bars: DataFrame) -> DataFrame:
    """One row per distinct bar (all eight columns equal, NULL = NULL, NaN = NaN).

    A hash aggregate with map-side partial aggregation: copies of a bar collapse
    before the shuffle, so a feed that repeats one bar many times stays cheap.
    """
    return bars.select(*BAR_COLUMNS).dropDuplicates()


def bars_clean(raw: DataFrame) -> DataFrame:
    """Distinct complete typed bars: the input of every averaging job.

    The completeness filter runs before the shuffle so incomplete rows never
    cross the network.
    """
    return bars_distinct(bars_drop_missing(bars_cast(raw)))


def bars_rejected(raw: DataFrame, line_key: tuple[str, ...] = ("file_key", "line_no")) -> DataFrame:
    """Distinct lines that cleaning drops, each with its first unusable field.

    ``line_key`` identifies a line; rows equal in it are copies and report once.
    """
    typed = bars_cast(raw, keep=line_key)
    return (
        typed.select(*line_key, first_unusable_field().alias("reason"))
        .where(F.col("reason").isNotNull())
        .dropDuplicates(list(line_key))
    )
