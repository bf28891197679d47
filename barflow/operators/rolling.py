"""Trailing n-bar means per symbol.

Bars count, not calendar days: within a symbol, bars are numbered 1, 2, ...
in bar order (date, then the measures ascending) and the n-bar mean of bar p
covers positions p-n+1 .. p.  Positions before n get NULL means; the row stays.

The plan never gathers a whole symbol into one task, because one symbol may
hold a large share of all rows:

1. Positions.  Bars are ranked within their (symbol, day), which is small; the
   per-day counts are accumulated per symbol over days, a table bounded by the
   calendar (one row per trading day) rather than by data volume.
2. Blocks.  Positions are cut into blocks of ``block`` bars.  Each block also
   receives the last ``max(n) - 1`` bars of the block before it as read-only
   halo rows, so every window lies inside one (symbol, block) group of at most
   ``block + max(n) - 1`` rows.
3. Means.  Inside a group, sums over runs of 4 bars are made from single bars, sums
   over 16 from those, then 64 and so on.  A 200-bar sum is three runs of 64 and two
   of 4, so its cost grows with the logarithm of its length.  Nothing is ever
   subtracted, so prices of any size and precision keep their full accuracy.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barflow.schemas import BAR_COLUMNS, MEASURES, WINDOWS

# Bars per block; any window up to this length fits in one block plus its halo.
DEFAULT_BLOCK = 2048
# Each run of bars is summed from this many runs of the size below.
RUN_FACTOR = 4


def warmup_mask(average: F.Column, position: F.Column, n: int) -> F.Column:
    """The average from a bar's n-th position on; NULL for the first n - 1 bars (the row stays)."""
    return F.when(position >= F.lit(n), average)


def bar_positions(bars: DataFrame, by: Sequence[str] = ("StockName",), pos: str = "pos") -> DataFrame:
    """Add ``pos``: the 1-based position of each bar within its symbol in bar order.

    Several bars of one symbol and date are separate positions, ordered by
    their measures.  Rows must be distinct in (by, Date, measures).
    """
    by = list(by)
    in_day = Window.partitionBy(*by, "Date").orderBy(*MEASURES)
    ranked = bars.withColumn("_rank_in_day", F.row_number().over(in_day))
    per_day = ranked.groupBy(*by, "Date").agg(F.max("_rank_in_day").alias("_bars_in_day"))
    earlier_days = Window.partitionBy(*by).orderBy("Date").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_day.select(
        *by,
        "Date",
        F.coalesce(F.sum("_bars_in_day").over(earlier_days), F.lit(0)).alias("_bars_before_day"),
    )
    return (
        ranked.join(offsets, [*by, "Date"])
        .withColumn(pos, (F.col("_bars_before_day") + F.col("_rank_in_day")).cast("bigint"))
        .drop("_rank_in_day", "_bars_before_day")
    )


def rolling_means(
    positioned: DataFrame,
    spans: Sequence[tuple[str, int]],
    by: Sequence[str] = ("StockName",),
    pos: str = "pos",
    measures: Sequence[str] = MEASURES,
    block: int = DEFAULT_BLOCK,
    ordered: bool = False,
    keep_group: bool = False,
) -> DataFrame:
    """Add ``<measure>_<suffix>`` for each ``(suffix, n)`` in ``spans``.

    The column is the mean of the measure over the bar and the n-1 bars before
    it, for bars at position n or later, and NULL before.  ``positioned`` must
    carry consecutive positions per symbol (see :func:`bar_positions`).  With ``ordered``,
    each partition of the result holds one range of symbols and positions, sorted.  With
    ``keep_group``, the number of a bar's block stays as ``_group``; the bars of a block
    are in one partition already, so grouping by it shuffles nothing.
    """
    by = list(by)
    widest = max(n for _, n in spans)
    if widest > block:
        raise ValueError(f"window of {widest} bars exceeds block of {block}")
    p = F.col(pos)
    blk = F.floor((p - 1) / F.lit(block)).cast("bigint")
    # The last widest-1 bars of a block are also halo rows of the next block.
    in_tail = ((p - 1) % F.lit(block)) >= F.lit(block - (widest - 1))
    grouped = positioned.withColumn("_group", F.explode(F.when(in_tail, F.array(blk, blk + 1)).otherwise(F.array(blk))))
    # Groups meet before any column is added, so that only the bars themselves are shuffled.
    grouped = grouped.repartitionByRange(*by, "_group") if ordered else grouped.repartition(*by, "_group")
    grouped = grouped.withColumn("_block", blk)
    over = f"OVER (PARTITION BY {', '.join(f'`{c}`' for c in by)}, _group ORDER BY `{pos}`)"

    def run(measure: str, size: int, back: int) -> str:
        """The sum over the ``size`` bars that end ``back`` bars before this one."""
        return f"lag(`_{measure}_{size}`, {back}) {over}" if back else f"`_{measure}_{size}`"

    grouped = grouped.withColumns({f"_{m}_1": F.col(m).cast("double") for m in measures})
    sizes = [1]
    while sizes[-1] * RUN_FACTOR <= widest:
        size = sizes[-1]
        grouped = grouped.withColumns({
            f"_{m}_{size * RUN_FACTOR}": F.expr(" + ".join(run(m, size, k * size) for k in range(RUN_FACTOR))) for m in measures})
        sizes.append(size * RUN_FACTOR)

    def mean(measure: str, n: int) -> F.Column:
        runs, back = [], 0
        for size in reversed(sizes):
            while n - back >= size:
                runs.append(run(measure, size, back))
                back += size
        return F.expr(f"({' + '.join(runs)}) / {n}")

    out_cols = [warmup_mask(mean(m, n), p, n).alias(f"{m}_{suffix}") for suffix, n in spans for m in measures]
    return (
        grouped.select(*positioned.columns, "_block", "_group", *out_cols)
        .where(F.col("_group") == F.col("_block"))
        .drop("_block", *([] if keep_group else ["_group"]))
    )


def crossings(means: DataFrame, fast: str, slow: str, by: Sequence[str] = ("StockName",), pos: str = "pos",
              block: int = DEFAULT_BLOCK) -> DataFrame:
    """Bars at which ``fast`` changes from one side of ``slow`` to the other, with ``direction`` (up or down).

    Averages that differ by no more than rounding have no side, and such bars are
    passed over.  Each block of bars takes the last side before it from the blocks'
    own last sides, so a symbol's bars need not meet in one task.
    """
    by = list(by)
    gap = F.col(fast) - F.col(slow)
    apart = F.abs(gap) > F.lit(1e-9) * F.greatest(F.abs(fast), F.abs(slow))
    sided = (means.withColumn("_side", F.when(apart, F.signum(gap))).where(F.col("_side").isNotNull())
             .withColumn("_block", F.floor((F.col(pos) - 1) / F.lit(block))))
    last = sided.groupBy(*by, "_block").agg(F.max_by("_side", pos).alias("_last"))
    carried = last.select(*by, "_block", F.lag("_last").over(Window.partitionBy(*by).orderBy("_block")).alias("_carried"))
    before = F.coalesce(F.lag("_side").over(Window.partitionBy(*by, "_block").orderBy(pos)), F.col("_carried"))
    return (sided.join(carried, [*by, "_block"]).withColumn("_before", before)
            .where(F.col("_side") != F.col("_before"))
            .withColumn("direction", F.when(F.col("_side") > 0, F.lit("up")).otherwise(F.lit("down")))
            .drop("_side", "_block", "_carried", "_before"))


def ma_spans(windows: Sequence[int] = WINDOWS) -> list[tuple[str, int]]:
    return [(f"ma{n}", n) for n in windows]


def inclusive_spans(windows: Sequence[int] = WINDOWS) -> list[tuple[str, int]]:
    """The literal frames: the bar plus the n bars before it (n + 1 bars)."""
    return [(f"inc{n}", n + 1) for n in windows]


def rolling_avg(bars: DataFrame, windows: Sequence[int] = WINDOWS, keep_position: bool = False,
                ordered: bool = False) -> DataFrame:
    """Bars plus ``<Measure>_ma<n>`` for every n in ``windows``, in ranges of symbol and date if ``ordered``."""
    out = rolling_means(bar_positions(bars.select(*BAR_COLUMNS)), ma_spans(windows), ordered=ordered)
    return out if keep_position else out.drop("pos")


def rolling_avg_inclusive(bars: DataFrame, windows: Sequence[int] = WINDOWS) -> DataFrame:
    """Bars plus ``<Measure>_inc<n>``: mean of n + 1 bars, NULL for the first n."""
    return rolling_means(bar_positions(bars.select(*BAR_COLUMNS)), inclusive_spans(windows)).drop("pos")
