"""What is known about bars and files over time: earlier values, missing days, missing names, unread files."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barflow.functions.keys import is_csv_key, key_url_decode
from barflow.operators.notifications import object_created_filter, split_rejects
from barflow.schemas import MEASURES


def bar_versions(lines: DataFrame) -> DataFrame:
    """Every value a symbol's bar of a day has had, with the time span in which it was current.

    ``lines`` are complete typed lines with ``file_time``, ``file_key`` and ``line_no``.  Of
    lines that landed together the one with the greatest file key, then line number
    counts.  A delivery that repeats the current values starts no new span.
    """
    landed = lines.groupBy("StockName", "Date", "file_time").agg(
        F.max(F.struct("file_key", "line_no", F.struct(*MEASURES).alias("bar"))).alias("last"))
    in_order = Window.partitionBy("StockName", "Date").orderBy("file_time")
    changed = landed.select("StockName", "Date", "file_time", F.col("last.bar").alias("bar")).withColumn(
        "before", F.lag("bar").over(in_order)).where(~F.col("bar").eqNullSafe(F.col("before")))
    return changed.select("StockName", "Date", "bar.*", F.col("file_time").alias("valid_from"),
                          F.lead("file_time").over(in_order).alias("valid_to"))


def trading_gaps(bars: DataFrame, rejected: DataFrame) -> DataFrame:
    """Runs of trading days without a bar inside each symbol's history.

    A trading day is one on which any symbol has a bar.  ``rejected`` names the symbol
    and day of unusable lines; ``rejected_days`` counts the missing days they explain.
    Windows run over days, of which there are few however many bars a day has.
    """
    own = bars.select("StockName", "Date").distinct()
    calendar = Window.orderBy("Date")
    days = own.select("Date").distinct().select(
        "Date", F.row_number().over(calendar).alias("number"), F.lag("Date").over(calendar).alias("day_before"),
        F.lead("Date").over(calendar).alias("day_after"))
    damaged = rejected.select("StockName", "Date").distinct().withColumn("damaged", F.lit(True))
    symbol_days = own.withColumn("known", F.lit(True)).join(damaged, ["StockName", "Date"], "full").join(days, "Date")
    by_day = Window.partitionBy("StockName").orderBy("Date")
    since = symbol_days.withColumn("since", F.last(F.when(F.col("known"), F.col("Date")), ignorenulls=True).over(by_day))
    # One row per day with a bar, with the damaged days that follow it.
    known = since.where("since is not null").groupBy("StockName", "since").agg(
        F.max(F.when(F.col("known"), F.struct("number", "day_before", "day_after"))).alias("day"),
        F.count_if(F.col("known").isNull()).alias("rejected_days"))
    following = F.lead("day").over(Window.partitionBy("StockName").orderBy("since"))
    return known.withColumn("next", following).where(F.col("next.number") > F.col("day.number") + 1).select(
        "StockName", F.col("day.day_after").alias("first_missing"), F.col("next.day_before").alias("last_missing"),
        (F.col("next.number") - F.col("day.number") - 1).cast("bigint").alias("missing_days"), "rejected_days")


def file_announcements(events: DataFrame) -> DataFrame:
    """CSV files named by usable creation messages (``file_key``) and when each was first announced."""
    usable, _ = split_rejects(events)
    records = usable.select("sent_at", F.explode(F.transform("_records", lambda r: F.struct(
        r["eventName"].alias("event_name"), r["s3"]["object"]["key"].alias("raw_key")))).alias("r")).select("sent_at", "r.*")
    return (object_created_filter(records).withColumn("file_key", key_url_decode(F.col("raw_key")))
            .groupBy("file_key").agg(F.min("sent_at").alias("notified_at")))


def csv_file_ledger(announced: DataFrame, loaded: DataFrame, lines: DataFrame, rejected: DataFrame) -> DataFrame:
    """Every CSV file that was announced, loaded or lies in the bucket, from its announcement to its lines.

    ``lines`` and ``rejected`` name lines by ``file_key`` and ``line_no``; copies of a line count once.
    """
    loads = loaded.groupBy("file_key").agg(F.min("loaded_at").alias("loaded_at"), F.count_distinct("batch_id").alias("loads"))
    marked = lines.select("file_key", "line_no", F.lit(0).alias("bad")).unionByName(
        rejected.select("file_key", "line_no", F.lit(1).alias("bad")))
    content = marked.groupBy("file_key", "line_no").agg(F.max("bad").alias("bad")).groupBy("file_key").agg(
        F.count("line_no").alias("data_lines"), F.sum("bad").alias("bad_lines"))
    files = announced.join(loads, "file_key", "full").join(content, "file_key", "full")
    return files.where(is_csv_key(F.col("file_key"))).select(
        "file_key", "notified_at", "loaded_at", F.coalesce("loads", F.lit(0).cast("bigint")).alias("loads"), "data_lines", "bad_lines")


def name_files(lines: DataFrame, known: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(bars of files without symbols under the name found for each file, files that stay unnamed).

    ``lines`` are typed lines with ``file_key``; a file counts if none of its lines has a
    StockName.  It belongs to the symbol whose ``known`` bars equal the most of its own,
    in date and all measures.  Files without an equal bar, or with a tie, stay unnamed.
    """
    values = ["Date", *MEASURES]
    unnamed = lines.groupBy("file_key").agg(F.count("StockName").alias("named")).where("named = 0").select("file_key")
    complete = F.lit(True)
    for c in values:
        complete &= F.col(c).isNotNull() & (F.lit(True) if c in ("Date", "Volume") else ~F.isnan(c))
    bars = lines.where(F.col("StockName").isNull() & complete).join(unnamed, "file_key").select("file_key", *values).distinct()
    votes = bars.join(known.select("StockName", *values).distinct(), values).groupBy("file_key", "StockName").agg(
        F.count(F.lit(1)).alias("equal"))
    # The greatest number of equal bars, and how many names reach it.
    most = votes.groupBy("file_key").agg(F.max("equal").alias("equal"))
    names = votes.join(most, ["file_key", "equal"]).groupBy("file_key").agg(
        F.min("StockName").alias("StockName"), F.count(F.lit(1)).alias("names")).where("names = 1").drop("names")
    return bars.join(names, "file_key").select("file_key", "StockName", *values), unnamed.join(names, "file_key", "left_anti")
