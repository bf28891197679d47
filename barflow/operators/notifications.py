"""Bucket notifications: from queue message bodies to new CSV object keys.

A body is a JSON object whose ``Records`` array holds one entry per object
event.  Bodies that cannot be used go to a quarantine with one reason;
every other body yields its records.  Removal events and non-CSV objects are
not errors: they are filtered out afterwards.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.functions.json_codec import is_json_object
from barflow.functions.keys import is_csv_key, key_url_decode

# Fields read from a record; leaves are parsed as text and typed afterwards so
# one odd field never voids the whole record.
_RECORD_SCHEMA = (
    "eventName string, eventTime string, "
    "s3 struct<bucket: struct<name: string>, object: struct<key: string, size: string>>"
)

MESSAGE_COLUMNS = ("message_id", "receive_count")


def _with_records(events: DataFrame) -> DataFrame:
    body = F.col("body")
    records = F.from_json(body, "Records array<string>")["Records"]
    parsed = F.transform(records, lambda r: F.from_json(r, _RECORD_SCHEMA))
    status = (
        F.when(~F.coalesce(is_json_object(body), F.lit(False)), F.lit("bad_json"))
        .when(records.isNull(), F.lit("no_records"))
        .when(F.size(records) == 0, F.lit("empty_records"))
        .otherwise(F.lit("ok"))
    )
    return events.select("*", status.alias("status"), parsed.alias("_records"))


def notification_parse(events: DataFrame) -> DataFrame:
    """Classify each body as ``ok``, ``bad_json``, ``no_records`` or ``empty_records``."""
    parsed = _with_records(events)
    count = F.when(F.col("status").isin("ok", "empty_records"), F.size("_records"))
    return parsed.select(*MESSAGE_COLUMNS, "sent_at", "status", count.cast("int").alias("record_count"))


def _explode_records(parsed: DataFrame, first_only: bool) -> DataFrame:
    if first_only:
        rows = parsed.select("*", F.lit(0).alias("record_pos"), F.get(F.col("_records"), 0).alias("r"))
    else:
        rows = parsed.select("*", F.posexplode("_records").alias("record_pos", "r"))
    return rows.select(
        *MESSAGE_COLUMNS,
        F.col("record_pos").cast("int").alias("record_pos"),
        F.col("r.eventName").alias("event_name"),
        F.col("r.eventTime").try_cast("timestamp").alias("event_time"),
        F.col("r.s3.object.key").alias("raw_key"),
        F.col("r.s3.object.size").try_cast("bigint").alias("size"),
        F.col("r.s3.bucket.name").alias("bucket"),
    )


def notification_records(events: DataFrame, first_only: bool = False) -> DataFrame:
    """Every record of every usable body (only the first with ``first_only``)."""
    parsed = _with_records(events).where(F.col("status") == "ok")
    return _explode_records(parsed, first_only)


def _reject_reason() -> F.Column:
    recs = F.col("_records")
    return (
        F.when(F.col("status") != "ok", F.col("status"))
        .when(F.exists(recs, lambda r: r.isNull() | r["eventName"].isNull()), F.lit("no_event_name"))
        .when(F.exists(recs, lambda r: r["s3"]["object"]["key"].isNull()), F.lit("no_key"))
    )


def notification_rejects(events: DataFrame) -> DataFrame:
    """Bodies that cannot be used, each with the first reason that applies."""
    parsed = _with_records(events).withColumn("reason", _reject_reason())
    return parsed.where(F.col("reason").isNotNull()).select(*MESSAGE_COLUMNS, "sent_at", "body", "reason")


def split_rejects(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(usable bodies with their parsed records, rejects with reason)."""
    parsed = _with_records(events).withColumn("reason", _reject_reason())
    good = parsed.where(F.col("reason").isNull())
    bad = parsed.where(F.col("reason").isNotNull()).select(*MESSAGE_COLUMNS, "sent_at", "body", "reason")
    return good, bad


def notification_objects(events: DataFrame) -> DataFrame:
    """Event name and still-encoded key of every record of every usable body."""
    good, _ = split_rejects(events)
    return _explode_records(good, False).select(*MESSAGE_COLUMNS, "record_pos", "event_name", "raw_key")


def object_created_filter(objects: DataFrame) -> DataFrame:
    """Keep events whose name starts with ``ObjectCreated`` (case-sensitive)."""
    return objects.where(F.col("event_name").startswith("ObjectCreated"))


def decoded_keys(objects: DataFrame) -> DataFrame:
    """Each distinct raw key with its decoding."""
    return objects.select("raw_key").distinct().select("raw_key", key_url_decode(F.col("raw_key")).alias("key"))


def csv_key_filter(created: DataFrame) -> DataFrame:
    """Created objects whose decoded key names a CSV file."""
    with_key = created.withColumn("key", key_url_decode(F.col("raw_key")))
    return with_key.where(is_csv_key(F.col("key"))).select(
        *MESSAGE_COLUMNS, "record_pos", "event_name", "key"
    )


def new_csv_keys(csv_objects: DataFrame, loaded_files: DataFrame | None = None) -> DataFrame:
    """Each new CSV key once, leaving out keys already recorded as loaded."""
    keys = csv_objects.select("key").distinct()
    if loaded_files is not None:
        seen = loaded_files.select(F.col("file_key").alias("key"))
        keys = keys.join(seen, "key", "left_anti")
    return keys


def csv_keys_from_events(events: DataFrame) -> DataFrame:
    """Usable bodies to created CSV objects with decoded keys (repeats kept)."""
    return csv_key_filter(object_created_filter(notification_objects(events)))
