"""JSON encoding of raw rows and decoding of topic messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow.schemas import TEXT_FIELDS



def row_json(fields: tuple[str, ...] = TEXT_FIELDS) -> Column:
    """A JSON object of the text fields; NULL fields are written as JSON null."""
    return F.to_json(F.struct(*[F.col(f) for f in fields]), {"ignoreNullFields": "false"})


def message_key(symbol: Column) -> Column:
    """The ticker as UTF-8 bytes (NULL stays NULL), used as the message key."""
    return F.encode(symbol, "UTF-8")


def is_json_object(text: Column) -> Column:
    """True when ``text`` is one complete JSON object."""
    # As the only element of an array, the text can hold nothing before or after the object.
    alone = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", {"allowSingleQuotes": "false"})
    return F.json_object_keys(text).isNotNull() & F.coalesce(F.size(alone) == 1, F.lit(False))


def text_with_numbers(text: Column) -> Column:
    """``text`` if it has a bare number for a value, else NULL."""
    return F.when(text.rlike(r'"\s*:\s*-?[0-9]'), text)


def _as_written(numbers: Column, name: str, value: Column) -> Column:
    """``value``, or for a bare number its characters in the text ``numbers``, which parsing would shorten."""
    number = F.regexp_extract(numbers, rf'"{name}"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1)
    return F.when(numbers.isNotNull() & (number.try_cast("double") == value.try_cast("double")), number).otherwise(value)


def decode_fields(messages: DataFrame, text: Column, keep: list[str]) -> DataFrame:
    """The eight bar fields as text from a JSON object, carrying ``keep`` columns.

    Strings give their characters and numbers the number as written.  When the
    object has no ``AdjClose`` key, ``Adj Close`` is used.  Text that is not a
    complete JSON object gives NULL in every field.  ``json_tuple`` reads all
    fields in one pass over the text, and as a generator it also keeps later
    filters from re-parsing the JSON.  Only texts with bare numbers are searched for
    how those were written.
    """
    names = [*TEXT_FIELDS, "Adj Close"]
    slots = [f"_f{i}" for i in range(len(names))]
    keys = F.json_object_keys(text)
    parsed = messages.select(
        *[F.col(c) for c in keep],
        is_json_object(text).alias("_is_object"),
        text_with_numbers(text).alias("_numbers"),
        F.coalesce(F.array_contains(keys, "AdjClose"), F.lit(False)).alias("_has_adj"),
        F.json_tuple(text, *names).alias(*slots),
    )
    slot = {n: _as_written(F.col("_numbers"), n, F.col(s)) for n, s in zip(names, slots)}
    cols = []
    for f in TEXT_FIELDS:
        value = slot[f]
        if f == "AdjClose":
            value = F.when(F.col("_has_adj"), value).otherwise(slot["Adj Close"])
        cols.append(F.when(F.col("_is_object"), value).alias(f))
    return parsed.select(*[F.col(c) for c in keep], "_is_object", *cols)
