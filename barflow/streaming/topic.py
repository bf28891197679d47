"""The consumer side of the topic: subscribe, decode, clean, remove repeats."""

from pyspark.sql import DataFrame, SparkSession

from barflow.operators.messages import typed_messages
from barflow.schemas import BAR_COLUMNS
from barflow.sources.topic import subscribe
from barflow.streaming.runner import run_available_now


def clean_bar_stream(messages: DataFrame, watermark: str | None = None) -> DataFrame:
    """Complete, typed bars seen for the first time, across all micro-batches.

    The set of bars already seen lives in the query's state store and is
    checkpointed.  By default nothing is forgotten, so the state grows with
    the number of distinct bars.  ``watermark`` (e.g. ``"30 days"``) bounds
    the state by message time instead: a repeat arriving later than that
    after its first copy is no longer recognised, so it is opt-in.
    """
    typed = typed_messages(messages)
    if watermark is None:
        return typed.select(*BAR_COLUMNS).dropDuplicates(list(BAR_COLUMNS))
    return (
        typed.withWatermark("timestamp", watermark)
        .dropDuplicatesWithinWatermark(list(BAR_COLUMNS))
        .select(*BAR_COLUMNS)
    )


def copy_topic(spark: SparkSession, topic_path: str, sink: str, checkpoint: str,
               max_files_per_trigger: int | None = None, fmt: str = "parquet",
               options: dict | None = None) -> None:
    """Copy the topic from its earliest offsets into a Parquet sink, every message once.

    The file sink commits each micro-batch in its own log, so a replay after
    a failure does not add rows twice.
    """
    messages = subscribe(spark, "price_bars", topic_path, fmt, options, max_files_per_trigger)
    run_available_now(
        messages.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
    )


def run_clean_bars(spark: SparkSession, topic_path: str, sink: str, checkpoint: str,
                   max_files_per_trigger: int | None = None, watermark: str | None = None,
                   fmt: str = "parquet", options: dict | None = None) -> None:
    """Run the cleaning stream over what the topic holds now, then stop cleanly.

    Running it again on the same checkpoint continues from the last committed
    offsets and still drops bars seen in earlier runs.
    """
    messages = subscribe(spark, "price_bars", topic_path, fmt, options, max_files_per_trigger)
    run_available_now(
        clean_bar_stream(messages, watermark).writeStream.format("parquet").option("path", sink)
        .option("checkpointLocation", checkpoint)
    )
