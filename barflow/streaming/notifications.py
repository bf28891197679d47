"""Notification queue as a stream: new CSV keys once each, bad messages quarantined."""

from pyspark.sql import DataFrame, SparkSession

from barflow.operators import notifications as ops
from barflow.streaming.runner import run_available_now

EVENT_SCHEMA = "message_id string, sent_at timestamp, receive_count int, body string"


def event_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(EVENT_SCHEMA).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.load(path)


def new_key_stream(events: DataFrame, loaded_files: DataFrame) -> DataFrame:
    """Created CSV keys not already loaded, each emitted once across all triggers.

    Keys already emitted are kept in the query's state store (checkpointed),
    so a key notified again later, or after a restart, is not emitted again.
    """
    keys = ops.csv_keys_from_events(events).select("key")
    fresh = keys.join(loaded_files.selectExpr("file_key AS key"), "key", "left_anti")
    return fresh.dropDuplicates(["key"])


def run_key_stream(spark: SparkSession, events_path: str, loaded_files: DataFrame, keys_sink: str,
                   rejects_sink: str, checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Emit new keys to ``keys_sink`` and quarantine unusable messages to ``rejects_sink``."""
    events = event_stream(spark, events_path, max_files_per_trigger)
    run_available_now(
        new_key_stream(events, loaded_files).writeStream.format("parquet").option("path", keys_sink)
        .option("checkpointLocation", checkpoint + "/keys")
    )
    rejects = ops.notification_rejects(event_stream(spark, events_path, max_files_per_trigger))
    run_available_now(
        rejects.writeStream.format("parquet").option("path", rejects_sink)
        .option("checkpointLocation", checkpoint + "/rejects")
    )


def run_notified_publisher(spark: SparkSession, events_path: str, loaded_files_path: str, bucket_root: str,
                           topic_path: str, quarantine_path: str, checkpoint: str,
                           max_files_per_trigger: int | None = None) -> None:
    """Publish the files the queue announces, as they are announced.

    Each micro-batch of queue messages quarantines unusable ones, takes the
    created CSV keys not yet in the loaded-files table, reads exactly those
    files from the bucket, publishes their lines and records them as loaded.
    Keys recorded by earlier micro-batches (or earlier runs) are never read
    again; a replayed micro-batch rewrites its own topic folder.
    """
    from barflow.plans.pipeline import publish_new_files

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        publish_new_files(spark, batch, loaded_files_path, bucket_root, topic_path, quarantine_path)
        batch.unpersist()

    events = event_stream(spark, events_path, max_files_per_trigger)
    run_available_now(events.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint))
