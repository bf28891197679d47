"""Topic messages: encoding raw rows, decoding bars, quarantining bad messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.functions.casting import cast_bars, first_unusable_field, is_complete
from barflow.functions.json_codec import decode_fields, message_key, row_json

MESSAGE_ID = ("topic", "partition", "offset")


def rows_to_json(raw: DataFrame) -> DataFrame:
    """One message per raw row: key = ticker bytes, value = JSON of the eight text fields."""
    return raw.select(
        message_key(F.col("StockName")).alias("key"),
        F.encode(row_json(), "UTF-8").alias("value"),
    )


def value_text(messages: DataFrame) -> F.Column:
    return F.col("value").cast("string")


def _decoded(messages: DataFrame) -> DataFrame:
    return decode_fields(messages, value_text(messages), [*MESSAGE_ID, "timestamp"])


def json_to_bars(messages: DataFrame) -> DataFrame:
    """The eight bar fields as text, one row per message, identified by its offset."""
    return _decoded(messages).drop("_is_object")


def typed_messages(messages: DataFrame, keep_incomplete: bool = False) -> DataFrame:
    """Decoded and cast messages (bar cast); by default only complete bars."""
    typed = cast_bars(json_to_bars(messages), keep=(*MESSAGE_ID, "timestamp"))
    return typed if keep_incomplete else typed.where(is_complete())


def message_rejects(messages: DataFrame) -> DataFrame:
    """Messages that cannot become a complete bar, with the reason.

    ``not_json`` when the value is NULL or not one JSON object, else the first
    unusable field in the order Date, StockName, Open ... Volume.
    """
    typed = cast_bars(_decoded(messages), keep=(*MESSAGE_ID, "timestamp", "_is_object"))
    reason = F.when(~F.col("_is_object"), F.lit("not_json")).otherwise(first_unusable_field())
    return typed.select(*MESSAGE_ID, "timestamp", reason.alias("reason")).where(F.col("reason").isNotNull())
